SELECT date, promoted['app_version'] AS app_version, count(*) AS events, count(duration) AS timed_events,
       sum(duration)::BIGINT AS total_duration_ms
FROM (SELECT date, CASE WHEN event_time >= TIMESTAMPTZ '2025-03-17 12:00:00+00' THEN metadata END AS promoted,
             CASE WHEN regexp_full_match(promoted['duration_ms'], '[0-9]{1,9}')
                  THEN promoted['duration_ms']::INT END AS duration
      FROM bronze_events)
GROUP BY ALL
