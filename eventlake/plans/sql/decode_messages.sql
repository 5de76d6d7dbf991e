SELECT log_partition, log_offset, readable, event_id, event_type, user_id, source, event_time,
       metadata_text
FROM {{decoded_messages}}
