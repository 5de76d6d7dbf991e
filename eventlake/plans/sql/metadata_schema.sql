SELECT event_type, key AS metadata_key, count(*) AS events, count(*) - count(value) AS null_values,
       count(DISTINCT value) AS distinct_values, max(length(value))::INT AS max_length,
       min(event_time) AS first_seen, max(event_time) AS last_seen,
       CASE WHEN count(value) = 0 THEN 'unknown'
            WHEN bool_and(value IN ('true', 'false')) THEN 'boolean'
            WHEN bool_and(regexp_full_match(value, '-?[0-9]+')) THEN 'integer'
            WHEN bool_and(regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?')) THEN 'decimal'
            ELSE 'string' END AS inferred_type
FROM (SELECT event_type, event_time, unnest(map_keys(metadata)) AS key, unnest(map_values(metadata)) AS value
      FROM bronze_events)
GROUP BY event_type, key
