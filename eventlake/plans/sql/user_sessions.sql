WITH paused AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) + INTERVAL 30 MINUTE AS opens
    FROM {{user_events}}
)
SELECT user_id, session_no, min(event_time) AS session_start, max(event_time) AS session_end,
       first(event_type ORDER BY event_time, event_type NULLS LAST) AS entry_type,
       last(event_type ORDER BY event_time, event_type NULLS LAST) AS exit_type,
       count(*) AS events, count(*) FILTER (event_type = 'purchase') AS purchases
FROM (SELECT *, 1 + count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_time) AS session_no FROM paused)
GROUP BY user_id, session_no
