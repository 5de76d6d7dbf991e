WITH loads AS (
    SELECT log_partition, count(*) AS messages, coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes,
           count(*) / avg(count(*)) OVER () AS load_ratio,
           min(log_offset) AS first_offset, max(log_offset) AS last_offset,
           count(*) FILTER (skipped > 0) AS holes, coalesce(sum(skipped), 0)::BIGINT AS missing_offsets
    FROM (SELECT *, log_offset - lag(log_offset) OVER (PARTITION BY log_partition ORDER BY log_offset) - 1 AS skipped
          FROM topic_messages)
    GROUP BY log_partition
), top_keys AS (
    SELECT log_partition, hex(key) AS top_key_hex, count(*) AS uses
    FROM topic_messages WHERE key IS NOT NULL GROUP BY log_partition, key
    QUALIFY row_number() OVER (PARTITION BY log_partition ORDER BY uses DESC, top_key_hex) = 1
)
SELECT loads.*, top_key_hex, coalesce(uses, 0) AS top_key_messages
FROM loads LEFT JOIN top_keys USING (log_partition)
