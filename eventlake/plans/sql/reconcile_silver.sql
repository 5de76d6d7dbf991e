WITH raw AS (
    SELECT date_trunc('minute', event_time) AS minute, event_type, count(*) AS events
    FROM bronze_events WHERE event_time IS NOT NULL GROUP BY ALL
), counted AS (
    SELECT "window".start AS minute, event_type, sum(event_count)::BIGINT AS events, count(*) AS written
    FROM silver_counts GROUP BY ALL
)
SELECT coalesce(r.minute, c.minute) AS window_start, coalesce(r.event_type, c.event_type) AS event_type,
       coalesce(r.events, 0) AS bronze_events, coalesce(c.events, 0) AS silver_events,
       coalesce(written, 0) AS silver_rows,
       CASE WHEN written IS NULL THEN 'missing' WHEN r.events IS NULL THEN 'orphan'
            WHEN c.events < r.events THEN 'short' ELSE 'excess' END AS status
FROM raw AS r FULL JOIN counted AS c ON r.minute = c.minute AND r.event_type IS NOT DISTINCT FROM c.event_type
WHERE bronze_events <> silver_events
  AND window_start::DATE IN (SELECT minute::DATE FROM raw INTERSECT SELECT minute::DATE FROM counted)
