SELECT date, count(*) AS row_count,
       count(*) FILTER (coalesce(event_id, event_type, user_id, source) IS NULL
                        AND event_time IS NULL AND metadata IS NULL) AS unreadable_rows,
       count(*) FILTER (coalesce(event_id, '') = '') AS no_event_id,
       count(*) FILTER (coalesce(user_id, '') = '') AS no_user_id,
       count(*) FILTER (coalesce(event_type, '') = '') AS no_event_type,
       count(*) FILTER (coalesce(source, '') = '') AS no_source,
       count(*) - count(event_time) AS no_event_time,
       count(nullif(event_id, '')) - count(DISTINCT nullif(event_id, '')) AS repeated_ids,
       count(event_time) FILTER (event_id <> '' AND user_id <> '' AND event_type <> '' AND source <> '')
       / count(*) AS complete_share
FROM bronze_events
GROUP BY date
