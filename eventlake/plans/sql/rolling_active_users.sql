WITH visits AS (SELECT DISTINCT user_id, date FROM {{user_events}})
SELECT d.date, count(DISTINCT user_id) FILTER (v.date = d.date) AS users_1d,
       count(DISTINCT user_id) FILTER (v.date > d.date - 7) AS users_7d,
       count(DISTINCT user_id) AS users_28d, users_1d / users_28d AS stickiness
FROM (SELECT DISTINCT date FROM visits) AS d JOIN visits AS v ON v.date BETWEEN d.date - 27 AND d.date
GROUP BY d.date
