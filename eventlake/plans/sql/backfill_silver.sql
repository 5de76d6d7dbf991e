SELECT "window".start AS window_start, "window"."end" AS window_end, event_type, event_count, date
FROM silver_counts
WHERE date NOT BETWEEN DATE '2025-02-26' AND DATE '2025-03-30'
UNION ALL
SELECT date_trunc('minute', event_time) AS minute, minute + INTERVAL 1 MINUTE, event_type, count(*), minute::DATE
FROM bronze_events
WHERE date BETWEEN DATE '2025-02-26' AND DATE '2025-03-30'
  AND event_time::DATE BETWEEN DATE '2025-02-26' AND DATE '2025-03-30'
GROUP BY minute, event_type
