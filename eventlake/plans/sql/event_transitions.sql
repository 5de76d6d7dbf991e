SELECT from_type, to_type, count(*) AS transitions, count(DISTINCT user_id) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS share, avg(gap) AS mean_seconds
FROM {{successors}}
WHERE to_type IS NOT NULL
GROUP BY from_type, to_type
