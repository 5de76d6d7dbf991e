WITH imported AS (
    SELECT *, ts::DATE AS date, date_trunc('minute', ts) AS minute,
           count(ts) OVER (PARTITION BY date_trunc('minute', ts), event_type) AS in_minute,
           CASE WHEN json_valid(props) THEN len(json_keys(props)) END AS keys
    FROM events
)
SELECT date, event_type, count(*) AS events, count(DISTINCT user_id) AS users,
       count(DISTINCT minute) AS windows, max(in_minute) AS peak_count,
       count(*) FILTER (keys > 0) AS with_metadata
FROM imported
GROUP BY ALL
