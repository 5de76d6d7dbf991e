SELECT date_trunc('hour', received_at) AS hour_start, count(DISTINCT request_id) AS requests,
       count(DISTINCT request_id) FILTER (field IS NOT NULL) AS rejected,
       rejected / requests AS rejected_share,
       count(*) FILTER (field = 'body') AS bad_body,
       count(*) FILTER (field = 'event_id') AS bad_event_id,
       count(*) FILTER (field = 'event_type') AS bad_event_type,
       count(*) FILTER (field = 'user_id') AS bad_user_id,
       count(*) FILTER (field = 'source') AS bad_source,
       count(*) FILTER (field = 'event_time') AS bad_event_time,
       count(*) FILTER (field = 'metadata') AS bad_metadata
FROM ingest_requests LEFT JOIN {{request_problems}} USING (request_id)
GROUP BY hour_start
