SELECT grouping(date, source, event_type)::INT AS rolled_up, date, source, event_type, count(*) AS events,
       count(DISTINCT user_id) AS users
FROM (SELECT * REPLACE (event_time::DATE AS date) FROM bronze_events)
GROUP BY CUBE (date, source, event_type)
HAVING count(*) > 0
