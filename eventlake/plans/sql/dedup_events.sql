SELECT event_id, event_time, user_id, event_type, source, count(*) OVER same AS copies,
       count(DISTINCT (event_time, user_id, event_type, source)) OVER same > 1 AS conflicting
FROM bronze_events
WHERE event_id <> ''
WINDOW same AS (PARTITION BY event_id)
QUALIFY row_number() OVER (PARTITION BY event_id
    ORDER BY event_time NULLS LAST, user_id NULLS LAST, event_type NULLS LAST, source NULLS LAST) = 1
UNION ALL
SELECT event_id, event_time, user_id, event_type, source, 1, false
FROM bronze_events
WHERE coalesce(event_id, '') = ''
