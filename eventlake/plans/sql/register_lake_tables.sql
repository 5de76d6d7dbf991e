SELECT table_name, date, count(*) AS row_count, sum(weight)::BIGINT AS events,
       count(DISTINCT event_type) AS event_types, min(time) AS first_time, max(time) AS last_time
FROM (SELECT 'bronze' AS table_name, date, 1 AS weight, event_type, event_time AS time FROM bronze_events
      UNION ALL
      SELECT 'silver', date, event_count, event_type, "window".start FROM silver_counts)
GROUP BY ALL
