WITH active AS (SELECT DISTINCT user_id, date_trunc('week', date)::DATE AS week_start FROM {{user_events}})
SELECT week_start, count(now) AS active_users, count(*) FILTER (week_start = first_week) AS new_users,
       count(*) FILTER (now AND earlier) AS retained_users,
       count(*) FILTER (earlier IS NULL AND week_start > first_week) AS returning_users,
       count(*) FILTER (now IS NULL) AS lost_users
FROM (SELECT *, true AS now, min(week_start) OVER (PARTITION BY user_id) AS first_week FROM active)
FULL JOIN (SELECT user_id, week_start + 7 AS week_start, true AS earlier FROM active) USING (user_id, week_start)
GROUP BY week_start
