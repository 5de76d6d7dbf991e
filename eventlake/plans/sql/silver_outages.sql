SELECT outage_start, outage_end,
       (SELECT count(*) FROM bronze_events WHERE event_time >= outage_start AND event_time < outage_end) AS raw_events
FROM (SELECT lag(minute) OVER (ORDER BY minute) + INTERVAL 1 MINUTE AS outage_start, minute AS outage_end
      FROM (SELECT DISTINCT "window".start AS minute FROM silver_counts))
WHERE outage_end >= outage_start + INTERVAL 1 HOUR
