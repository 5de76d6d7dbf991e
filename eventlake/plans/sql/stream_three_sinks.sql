WITH events AS MATERIALIZED (
    SELECT *, event_time::DATE AS date, date_trunc('minute', event_time) AS minute
    FROM {{decoded_messages}}
)
SELECT 'bronze' AS sink, date, event_type, count(*) AS row_count, count(*) AS events
FROM events GROUP BY ALL
UNION ALL
SELECT 'serving', date, event_type, count(DISTINCT minute), count(*)
FROM events WHERE minute IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'silver', date, event_type, count(DISTINCT minute), count(*)
FROM events WHERE minute + INTERVAL 3 MINUTE <= (SELECT max(event_time) FROM events) GROUP BY ALL
