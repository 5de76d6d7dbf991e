WITH documents AS MATERIALIZED (
    SELECT date_trunc('minute', event_time) AS window_start, event_type, count(*) AS events
    FROM {{accepted_requests}} GROUP BY ALL
)
SELECT * FROM {{served_metrics}}
