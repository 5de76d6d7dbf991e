SELECT *, date_trunc('minute', event_time) AS window_start,
       date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end
FROM {{decoded_messages}}
WHERE event_time IS NOT NULL
