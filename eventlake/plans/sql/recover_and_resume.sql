WITH messages AS MATERIALIZED (
    SELECT *, appended_at < TIMESTAMPTZ '2025-03-31 23:00:00+00' AS streamed,
           appended_at >= TIMESTAMPTZ '2025-04-01 01:00:00+00' AS resumed
    FROM {{decoded_messages}}
), landed AS (
    SELECT event_id, event_type, event_time FROM bronze_events
    UNION ALL SELECT event_id, event_type, event_time FROM messages WHERE streamed
), merged AS (
    SELECT * FROM messages ANTI JOIN landed USING (event_id) WHERE NOT resumed AND event_id <> ''
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY appended_at, log_partition, log_offset) = 1
), bronze AS (
    SELECT event_type, event_time, false AS resumed FROM landed
    UNION ALL SELECT event_type, event_time, false FROM merged
    UNION ALL SELECT event_type, event_time, true FROM messages WHERE resumed
), fronts AS (
    SELECT max(event_time) FILTER (NOT resumed) AS first_front, max(event_time) AS last_front FROM messages
), minutes AS (
    SELECT window_start, event_type, window_start <= last_front - INTERVAL 3 MINUTE AS closed, count(*) AS landed,
           count(window_start) FILTER (NOT resumed OR first_front IS NULL OR window_start > first_front - INTERVAL 3 MINUTE) AS counted
    FROM (SELECT *, date_trunc('minute', event_time) AS window_start FROM bronze), fronts GROUP BY ALL
)
SELECT window_start, event_type, landed AS bronze_events, nullif(counted, 0) AS serving_events,
       CASE WHEN closed THEN nullif(counted, 0) END AS silver_events
FROM minutes
