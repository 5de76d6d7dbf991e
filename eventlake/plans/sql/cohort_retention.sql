WITH visits AS (SELECT DISTINCT user_id, date FROM {{user_events}}),
members AS (
    SELECT user_id, min(date) AS cohort_date, count(*) OVER (PARTITION BY min(date)) AS cohort_users
    FROM visits GROUP BY user_id
)
SELECT cohort_date, (date - cohort_date)::INT AS day_offset, cohort_users, count(*) AS retained_users,
       count(*) / cohort_users AS retention
FROM visits JOIN members USING (user_id)
GROUP BY cohort_date, date, cohort_users
