WITH events AS MATERIALIZED (
    SELECT user_id, event_time, event_type,
           event_time > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) + INTERVAL 30 MINUTE AS opens
    FROM {{timed_messages}} WHERE user_id IS NOT NULL
)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events,
       count(*) FILTER (event_type = 'purchase') AS purchases
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_time) AS number FROM events)
GROUP BY user_id, number
HAVING max(event_time) + INTERVAL 32 MINUTE <= (SELECT date_trunc('millisecond', max(event_time)) FROM events)
