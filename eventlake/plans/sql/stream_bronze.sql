SELECT event_id, event_type, user_id, source, event_time, metadata_text, event_time::DATE AS date
FROM {{decoded_messages}}
