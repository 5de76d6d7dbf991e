SELECT *
FROM (SELECT request_id,
             nullif(max(text) FILTER (field = 'event_id'), '') AS given_id,
             max(text) FILTER (field = 'user_id') AS user_id,
             max(text) FILTER (field = 'event_type') AS event_type,
             max(text) FILTER (field = 'source') AS source
      FROM {{request_members}} GROUP BY request_id)
JOIN (SELECT request_id, received_at FROM ingest_requests) USING (request_id)
JOIN {{posted_times}} USING (request_id)
LEFT JOIN (SELECT request_id, string_agg(key || '=' || text, ';' ORDER BY key) AS metadata_text
           FROM {{posted_metadata}} GROUP BY request_id) USING (request_id)
ANTI JOIN {{request_problems}} USING (request_id)
