SELECT window_start::DATE AS date, event_type, sum(documents)::BIGINT AS documents, count(*) AS windows,
       sum(served_count)::BIGINT AS served_events, sum(current_count)::BIGINT AS current_events,
       sum(served_count) / nullif(sum(current_count), 0) AS inflation,
       count(*) FILTER (current_count < highest_count) AS regressed_windows
FROM {{current_documents}}
GROUP BY ALL
