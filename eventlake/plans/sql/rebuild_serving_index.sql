SELECT coalesce(s.window_start, c.window_start) AS window_start,
       coalesce(s.event_type, c.event_type) AS event_type,
       coalesce(total, current_count) AS event_count, current_count AS previous_count,
       CASE WHEN current_count IS NULL THEN 'inserted' WHEN total <> current_count THEN 'updated'
            ELSE 'kept' END AS action
FROM (SELECT "window".start AS window_start, event_type, sum(event_count)::BIGINT AS total
      FROM silver_counts GROUP BY ALL) AS s
FULL JOIN {{current_documents}} AS c
  ON s.window_start = c.window_start AND s.event_type IS NOT DISTINCT FROM c.event_type
