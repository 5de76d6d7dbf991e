WITH events AS MATERIALIZED {{timed_messages}}
SELECT window_start, window_end, event_type, count(*) AS event_count, window_start::DATE AS date
FROM events
WHERE window_end <= (SELECT max(event_time) - INTERVAL 2 MINUTE FROM events)
GROUP BY ALL
