SELECT user_id, count(*) AS estimated_events, sum(count(*)) OVER ()::BIGINT AS total_events
FROM bronze_events
WHERE user_id IS NOT NULL
GROUP BY user_id
QUALIFY estimated_events * 200 >= total_events
