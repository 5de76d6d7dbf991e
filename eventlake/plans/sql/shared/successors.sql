-- Each typed event with its user's next one, if that follows within thirty minutes.
SELECT user_id, from_type, CASE WHEN gap <= 1800 THEN next_type END AS to_type, gap
FROM (SELECT user_id, event_type AS from_type, lead(event_type) OVER w AS next_type,
             (epoch_us(lead(event_time) OVER w) - epoch_us(event_time)) / 1e6 AS gap
      FROM {{user_events}}
      WHERE event_type IS NOT NULL
      WINDOW w AS (PARTITION BY user_id ORDER BY event_time, event_type))
