-- Timed messages with the cutoff that the earlier hours of the log have set.
WITH events AS (SELECT *, date_trunc('hour', appended_at) AS delivery_hour FROM {{timed_messages}})
SELECT *, coalesce(window_end <= cutoff, false) AS late
FROM events
JOIN (SELECT delivery_hour,
             date_trunc('millisecond', max(max(event_time)) OVER (
                 ORDER BY delivery_hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
             )) - INTERVAL 2 MINUTE AS cutoff
      FROM events GROUP BY delivery_hour) USING (delivery_hour)
