WITH writes AS MATERIALIZED (
    SELECT 1 AS step, window_start, event_type, current_count AS events FROM {{current_documents}}
    UNION ALL SELECT 2, "window".start, event_type, sum(event_count)::BIGINT FROM silver_counts GROUP BY ALL
    UNION ALL SELECT 3, window_start, event_type, count(*) FROM {{timed_messages}} GROUP BY ALL
), stores AS MATERIALIZED (
    SELECT stage, window_start, event_type, arg_max(events, step) AS events
    FROM writes JOIN (VALUES ('damaged', 1), ('repaired', 2), ('resumed', 3)) AS stages(stage, through) ON step <= through
    GROUP BY ALL
)
(WITH documents AS (FROM stores WHERE stage = 'damaged') SELECT 'damaged' AS stage, * FROM {{served_metrics}})
UNION ALL
(WITH documents AS (FROM stores WHERE stage = 'repaired') SELECT 'repaired', * FROM {{served_metrics}})
UNION ALL
(WITH documents AS (FROM stores WHERE stage = 'resumed') SELECT 'resumed', * FROM {{served_metrics}})
