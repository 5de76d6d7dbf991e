SELECT grain, bucket_start, if(grouping(source) = 1, 'all', 'source') AS scope, source,
       count(DISTINCT user_id) AS active_users, count(*) AS events
FROM (SELECT *, date_trunc(grain, event_time) AS bucket_start
      FROM {{user_events}}, (VALUES ('hour'), ('day'), ('week')) AS grains(grain))
GROUP BY grain, bucket_start, ROLLUP (source)
