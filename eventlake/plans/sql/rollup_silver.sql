SELECT grain, date_trunc(grain, minute) AS bucket_start, event_type, sum(total)::BIGINT AS events,
       count(*) AS active_minutes, max(total)::BIGINT AS peak_count,
       first(minute ORDER BY total DESC, minute) AS peak_minute
FROM (SELECT "window".start AS minute, event_type, sum(event_count) AS total FROM silver_counts GROUP BY ALL),
     (VALUES ('hour'), ('day'), ('week')) AS grains(grain)
GROUP BY ALL
