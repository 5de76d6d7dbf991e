SELECT window_start, event_type, count(*) AS event_count, window_start::DATE AS date
FROM {{hourly_deliveries}}
WHERE NOT late
GROUP BY ALL
