SELECT count(window_start) AS active_users, 'Active windows with event_count > 0' AS definition
FROM index_documents
WHERE event_count > 0
