SELECT delay_minutes, source, count(*) AS events,
       count(*) FILTER (window_end <= front - to_minutes(delay_minutes)) AS at_risk, at_risk / events AS share
FROM (SELECT source, window_end,
             max(event_time) OVER (ORDER BY epoch_us(appended_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
      FROM {{timed_messages}}),
     (SELECT unnest([0, 1, 2, 5, 10, 30, 60]) AS delay_minutes)
GROUP BY delay_minutes, source
