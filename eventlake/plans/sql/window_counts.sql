SELECT date_trunc('minute', event_time) AS window_start, window_start + INTERVAL 1 MINUTE AS window_end,
       event_type, count(*) AS event_count, window_start::DATE AS date
FROM bronze_events
WHERE event_time IS NOT NULL
GROUP BY window_start, event_type
