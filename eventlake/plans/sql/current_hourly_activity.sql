WITH timed AS (
    SELECT date_trunc('hour', window_start AT TIME ZONE 'UTC') AS hour, current_count FROM {{current_documents}}
)
SELECT row_number() OVER (ORDER BY hour) AS position, strftime(hour, '%Y-%m-%dT%H:00:00.000Z') AS "window",
       coalesce(sum(current_count), 0)::BIGINT AS events
FROM (SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM timed)
LEFT JOIN timed USING (hour)
GROUP BY hour
