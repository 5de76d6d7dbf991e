WITH views AS (
    SELECT *, min(event_time) FILTER (event_type = 'view') OVER (PARTITION BY user_id, date) AS one
    FROM {{user_events}}
), clicks AS (
    SELECT *, min(event_time) FILTER (event_type = 'click' AND event_time > one) OVER (PARTITION BY user_id, date) AS two
    FROM views WHERE one IS NOT NULL
), purchases AS (
    SELECT user_id, date, one, two, min(event_time) FILTER (event_type = 'purchase' AND event_time > two) AS three
    FROM clicks GROUP BY user_id, date, one, two
)
SELECT date, count(one) AS viewed, count(two) AS clicked, count(three) AS purchased,
       count(three) / count(one) AS conversion, median(epoch_us(three) - epoch_us(one)) / 1e6 AS median_seconds
FROM purchases
GROUP BY date
