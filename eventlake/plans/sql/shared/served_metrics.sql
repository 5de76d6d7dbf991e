-- The four served metrics over `documents`, which the enclosing statement defines.
SELECT 'active_users' AS metric, '' AS label, count(*) AS value FROM documents WHERE events > 0
UNION ALL
SELECT 'event_count', '', least(count(*), 10000) FROM documents
UNION ALL
(SELECT 'events_by_type', event_type, sum(events)::BIGINT FROM documents
 WHERE event_type IS NOT NULL GROUP BY event_type ORDER BY count(*) DESC, event_type LIMIT 10)
UNION ALL
SELECT 'activity_windows', window_start::DATE || 'T00:00:00.000Z', sum(events)::BIGINT FROM documents
GROUP BY window_start::DATE
