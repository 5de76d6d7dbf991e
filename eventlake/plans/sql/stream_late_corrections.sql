SELECT window_start, event_type, count(*) FILTER (NOT late) AS served_count,
       count(*) FILTER (late) AS late_events, count(*) AS event_count
FROM {{hourly_deliveries}}
GROUP BY ALL
HAVING late_events > 0
