SELECT row_number() OVER (ORDER BY count(*) DESC, event_type)::INT AS position, event_type,
       coalesce(sum(event_count), 0)::BIGINT AS events
FROM index_documents
WHERE event_type IS NOT NULL
GROUP BY event_type
ORDER BY 1
LIMIT 10
