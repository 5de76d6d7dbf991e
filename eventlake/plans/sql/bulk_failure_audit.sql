WITH replies AS (
    SELECT call_id, batch_id, coalesce(http_status >= 300, true) AS refused,
           CASE WHEN http_status < 300 AND json_valid(body) THEN
                CASE WHEN json_type(body, '$.items') = 'ARRAY' THEN json_extract(body, '$.items[*]') END
           END AS entries
    FROM bulk_responses
), calls AS (
    SELECT *, list_filter(entries, lambda item: try_cast(item ->> '$.index.status' AS DOUBLE) >= 300) AS failed,
           CASE WHEN refused THEN 'refused' WHEN entries IS NULL THEN 'unreadable'
                WHEN len(failed) > 0 THEN 'partial' ELSE 'stored' END AS outcome
    FROM replies
)
SELECT call_id, batch_id, outcome, len(entries) AS items, len(failed) AS failed_items,
       failed[1] ->> '$.index.error.type' AS first_error,
       bool_and(outcome <> 'stored') OVER (PARTITION BY batch_id) AS resend
FROM calls
