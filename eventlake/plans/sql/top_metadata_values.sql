SELECT key AS metadata_key, row_number() OVER (PARTITION BY key ORDER BY count(*) DESC, value)::INT AS position,
       value AS metadata_value, count(*) AS events, count(DISTINCT user_id) AS users
FROM (SELECT user_id, unnest(map_keys(metadata)) AS key, unnest(map_values(metadata)) AS value FROM bronze_events)
WHERE value IS NOT NULL
GROUP BY key, value
QUALIFY "position" <= 10
