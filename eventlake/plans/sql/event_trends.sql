WITH busy AS (
    SELECT if(grouping(event_type) = 1, 'all', 'type') AS scope, event_type, hour, sum(event_count)::BIGINT AS total
    FROM (SELECT *, date_trunc('hour', "window".start) AS hour FROM silver_counts)
    GROUP BY hour, ROLLUP (event_type)
)
SELECT g.scope, g.event_type, hour_start, coalesce(total, 0) AS events,
       avg(coalesce(total, 0)) OVER (PARTITION BY g.scope, g.event_type ORDER BY hour_start ROWS 23 PRECEDING) AS average_24h
FROM (SELECT scope, event_type, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour_start
      FROM busy GROUP BY scope, event_type) AS g
LEFT JOIN busy AS b ON g.scope = b.scope AND g.event_type IS NOT DISTINCT FROM b.event_type AND hour_start = hour
