-- The newest usable document of each window and type.
SELECT started AS window_start, event_type, arg_max(event_count, seq_no) AS current_count,
       max(seq_no) AS seq_no, count(*) AS documents, sum(event_count) AS served_count,
       max(event_count) AS highest_count
FROM (SELECT * EXCLUDE (window_start), try_cast(window_start AS TIMESTAMP) AT TIME ZONE 'UTC' AS started
      FROM index_documents
      WHERE regexp_full_match(window_start, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        AND window_start >= '0001')
WHERE started IS NOT NULL AND event_count IS NOT NULL
GROUP BY started, event_type
