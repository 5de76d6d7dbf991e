SELECT delivery_hour, window_start, window_end, event_type,
       sum(count(*)) OVER (PARTITION BY window_start, event_type ORDER BY delivery_hour)::BIGINT AS event_count,
       window_start::DATE AS date
FROM {{hourly_deliveries}}
WHERE NOT late
GROUP BY delivery_hour, window_start, window_end, event_type
