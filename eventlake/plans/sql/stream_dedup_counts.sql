SELECT window_start, event_type,
       count(DISTINCT (event_id, event_time)) FILTER (event_id <> '')
       + count(*) FILTER (coalesce(event_id, '') = '') AS event_count
FROM {{timed_messages}}
GROUP BY ALL
