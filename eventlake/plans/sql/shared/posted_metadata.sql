-- The last value under each key of a request's metadata object.
SELECT request_id, m.key, m.type, m.value ->> '$' AS text
FROM (SELECT request_id, value AS object FROM {{request_members}}
      WHERE field = 'metadata' AND type = 'OBJECT'), json_each(object) AS m
QUALIFY row_number() OVER (PARTITION BY request_id, m.key ORDER BY m.id DESC) = 1
