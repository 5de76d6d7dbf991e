SELECT started AS window_start, started + INTERVAL 5 MINUTE AS window_end, source, count(*) AS events,
       count(*) FILTER (event_type = 'error') AS errors, errors / events AS error_share
FROM (SELECT source, event_type, window_start - to_minutes(unnest([0, 1, 2, 3, 4])) AS started
      FROM {{timed_messages}})
GROUP BY started, source
