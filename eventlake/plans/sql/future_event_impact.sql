WITH events AS (
    SELECT *, coalesce(event_time > max(event_time) OVER (
               ORDER BY appended_at, log_partition, log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ), true) AS leads
    FROM {{timed_messages}}
), reigns AS MATERIALIZED (
    SELECT *, count(*) FILTER (leads) OVER (ORDER BY appended_at, log_partition, log_offset) AS reign FROM events
)
SELECT l.log_partition, l.log_offset, l.user_id, l.event_time,
       (epoch_us(l.event_time) - epoch_us(l.appended_at)) / 1e6 AS ahead_seconds,
       count(*) FILTER (e.appended_at <= e.event_time + INTERVAL 2 MINUTE
                        AND e.window_end <= l.event_time - INTERVAL 2 MINUTE) AS victims
FROM reigns AS l JOIN reigns AS e USING (reign)
WHERE l.leads AND l.event_time > l.appended_at + INTERVAL 2 MINUTE
GROUP BY ALL
