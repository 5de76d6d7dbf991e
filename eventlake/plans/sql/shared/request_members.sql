-- The last value under each key of the bodies that are JSON objects; {} gives one row of nulls.
-- DuckDB lets trailing commas, NaN and Infinity pass, so they are looked for outside the strings.
WITH objects AS MATERIALIZED (
    SELECT request_id, body
    FROM ingest_requests
    WHERE json_valid(body) AND regexp_matches(body, '^\s*\{')
      AND NOT regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf')
)
SELECT request_id, m.key AS field, m.type, m.value, m.value ->> '$' AS text
FROM objects LEFT JOIN LATERAL json_each(body) AS m ON true
QUALIFY row_number() OVER (PARTITION BY request_id, m.key ORDER BY m.id DESC) = 1
