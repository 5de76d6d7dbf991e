SELECT user_id, count(*) OVER own AS events, min(event_time) OVER own AS first_seen,
       event_time AS last_seen, event_type AS last_type, source AS last_source
FROM {{timed_messages}}
WHERE user_id IS NOT NULL
WINDOW own AS (PARTITION BY user_id)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC, log_partition DESC, log_offset DESC) = 1
