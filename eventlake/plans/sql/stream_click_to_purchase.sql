WITH events AS MATERIALIZED (SELECT * FROM {{timed_messages}} WHERE user_id IS NOT NULL)
SELECT p.log_partition, p.log_offset, p.user_id, p.event_time AS purchase_time,
       max(c.event_time) AS click_time,
       (epoch_us(p.event_time) - epoch_us(max(c.event_time))) / 1e6 AS seconds_since_click
FROM (SELECT * FROM events WHERE event_type = 'purchase') AS p
LEFT JOIN (SELECT * FROM events WHERE event_type = 'click') AS c
  ON c.user_id = p.user_id AND c.event_time BETWEEN p.event_time - INTERVAL 10 MINUTE AND p.event_time
GROUP BY p.log_partition, p.log_offset, p.user_id, p.event_time
