SELECT * REPLACE (event_time::DATE AS date)
FROM bronze_events
WHERE user_id IS NOT NULL AND event_time IS NOT NULL
