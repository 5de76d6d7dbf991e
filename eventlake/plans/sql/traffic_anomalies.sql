WITH busy AS (
    SELECT event_type, date_trunc('hour', "window".start) AS hour, sum(event_count) AS total
    FROM silver_counts GROUP BY ALL
), compared AS (
    SELECT t.event_type, hour_start, coalesce(total, 0)::BIGINT AS events,
           sum(coalesce(total, 0)) OVER week AS usual, count(*) OVER week AS days
    FROM (SELECT DISTINCT event_type FROM busy) AS t
    JOIN (SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour_start FROM busy) ON true
    LEFT JOIN busy AS b ON t.event_type IS NOT DISTINCT FROM b.event_type AND hour_start = hour
    WINDOW week AS (PARTITION BY t.event_type, hour(hour_start) ORDER BY hour_start
                    ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT event_type, hour_start, events, usual / 7 AS baseline,
       CASE WHEN events >= 5 AND 7 * events > 3 * usual THEN 'spike'
            WHEN usual >= 35 AND 21 * events < usual THEN 'drop' END AS kind
FROM compared
WHERE days = 7 AND kind IS NOT NULL
