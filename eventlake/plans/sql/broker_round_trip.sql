SELECT source, event_type, count(*) AS events, count(DISTINCT user_id) AS users
FROM {{accepted_requests}}
GROUP BY ALL
