SELECT *, sum(events) OVER ()::BIGINT AS total_events, events / nullif(sum(events) OVER (), 0) AS share,
       row_number() OVER (ORDER BY events DESC, event_type NULLS LAST) AS position
FROM (SELECT event_type, sum(current_count)::BIGINT AS events,
             count(*) FILTER (current_count > 0) AS active_windows
      FROM {{current_documents}} GROUP BY ALL)
