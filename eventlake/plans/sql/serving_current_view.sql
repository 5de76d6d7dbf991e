SELECT window_start, event_type, current_count AS event_count, seq_no, documents
FROM {{current_documents}}
