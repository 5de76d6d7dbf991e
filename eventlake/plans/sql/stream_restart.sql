WITH events AS MATERIALIZED (
    SELECT *, appended_at < TIMESTAMPTZ '2025-04-01 00:00:00+00' AS first_run FROM {{timed_messages}}
), fronts AS (
    SELECT max(event_time) FILTER (first_run) AS first_front, max(event_time) AS last_front FROM events
), minutes AS (
    SELECT window_start, event_type, window_end <= last_front - INTERVAL 2 MINUTE AS closed,
           count(*) AS landed,
           count(*) FILTER (first_run OR first_front IS NULL OR window_end > first_front - INTERVAL 2 MINUTE) AS counted
    FROM events, fronts GROUP BY ALL
)
SELECT window_start, event_type, landed AS bronze_events, nullif(counted, 0) AS serving_events,
       CASE WHEN closed THEN nullif(counted, 0) END AS silver_events
FROM minutes
