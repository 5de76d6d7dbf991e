WITH dated AS (
    SELECT try_cast(date AS DATE)::TIMESTAMP AS hour, event_count
    FROM index_documents WHERE regexp_full_match(date, '\d{4}-\d\d-\d\d') AND date >= '0001'
)
SELECT row_number() OVER (ORDER BY hour) AS position, strftime(hour, '%Y-%m-%dT%H:00:00.000Z') AS "window",
       coalesce(sum(event_count), 0)::BIGINT AS events
FROM (SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM dated)
LEFT JOIN dated USING (hour)
GROUP BY hour
