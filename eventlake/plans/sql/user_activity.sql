WITH events AS {{user_events}},
streaks AS (
    SELECT user_id, count(*) AS days
    FROM (SELECT user_id, date - row_number() OVER (PARTITION BY user_id ORDER BY date)::INT AS anchor
          FROM (SELECT DISTINCT user_id, date FROM events))
    GROUP BY user_id, anchor
), sources AS (
    SELECT user_id, source, count(*) AS uses FROM events WHERE source IS NOT NULL GROUP BY ALL
)
SELECT *
FROM (SELECT user_id, count(*) AS events, count(*) FILTER (event_type = 'purchase') AS purchases,
             min(event_time) AS first_seen, max(event_time) AS last_seen, count(DISTINCT date) AS active_days
      FROM events GROUP BY user_id)
JOIN (SELECT user_id, max(days) AS longest_streak FROM streaks GROUP BY user_id) USING (user_id)
LEFT JOIN (SELECT user_id, first(source ORDER BY uses DESC, source) AS main_source
           FROM sources GROUP BY user_id) USING (user_id)
