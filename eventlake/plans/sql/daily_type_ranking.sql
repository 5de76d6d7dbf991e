WITH days AS (
    SELECT "window".start::DATE AS day, event_type, sum(event_count)::BIGINT AS events FROM silver_counts GROUP BY ALL
)
SELECT d.day AS date, d.event_type, d.events, d.events / nullif(sum(d.events) OVER (PARTITION BY d.day), 0) AS share,
       rank() OVER (PARTITION BY d.day ORDER BY d.events DESC) AS day_rank,
       coalesce(w.events, 0) AS week_ago_events, (d.events - w.events) / nullif(w.events, 0) AS growth
FROM days AS d LEFT JOIN days AS w ON w.day = d.day - 7 AND w.event_type IS NOT DISTINCT FROM d.event_type
