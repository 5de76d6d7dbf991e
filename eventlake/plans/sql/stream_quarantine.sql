SELECT *
FROM (SELECT log_partition, log_offset,
             CASE WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty'
                  WHEN NOT readable THEN 'unreadable'
                  WHEN event_time IS NULL THEN 'no_time'
                  WHEN user_id IS NULL OR event_type IS NULL OR source IS NULL THEN 'missing_field'
                  WHEN coalesce(event_id, '') = '' THEN 'no_id'
                  WHEN key IS DISTINCT FROM encode(user_id) THEN 'wrong_key' END AS reason,
             hex(value) AS payload_hex
      FROM {{decoded_messages}})
WHERE reason IS NOT NULL
