WITH members AS {{request_members}}
SELECT request_id, 'body' AS field, 'invalid' AS problem
FROM ingest_requests ANTI JOIN members USING (request_id)
UNION ALL
SELECT request_id, field, 'missing'
FROM (SELECT DISTINCT request_id, unnest(['user_id', 'event_type', 'source', 'event_time']) AS field FROM members)
ANTI JOIN members USING (request_id, field)
UNION ALL
SELECT request_id, field, 'invalid'
FROM members
WHERE (field IN ('user_id', 'event_type', 'source') AND type <> 'VARCHAR')
   OR (field = 'event_id' AND type NOT IN ('VARCHAR', 'NULL'))
   OR (field = 'event_time'
       AND request_id NOT IN (SELECT request_id FROM {{posted_times}} WHERE form <> 'invalid'))
   OR (field = 'metadata' AND (type <> 'OBJECT'
       OR request_id IN (SELECT request_id FROM {{posted_metadata}} AS m WHERE m.type <> 'VARCHAR')))
