WITH documents AS (SELECT window_start, event_type, current_count AS events FROM {{current_documents}})
SELECT * FROM {{served_metrics}}
