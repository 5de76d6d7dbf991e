WITH files AS (
    SELECT prefix, last_modified
    FROM (VALUES ('bronze/user_events/'), ('silver/user_metrics/')) AS watched(prefix)
    JOIN {{data_files}} ON starts_with(path, prefix)
), checks AS (
    SELECT prefix, unnest(generate_series(time_bucket(INTERVAL 5 MINUTE, min(last_modified)),
                                          TIMESTAMPTZ '2025-03-31 00:00:00+00', INTERVAL 5 MINUTE)) AS check_time
    FROM files GROUP BY prefix
), verdicts AS (
    SELECT c.prefix, check_time, last_modified AS last_write,
           (epoch_us(check_time) - epoch_us(last_modified)) / 6e7 AS age_minutes,
           if(age_minutes > 10, 'stale', 'healthy') AS status
    FROM checks AS c ASOF JOIN files AS f ON c.prefix = f.prefix AND check_time >= last_modified
)
SELECT * EXCLUDE (run),
       count(*) FILTER (status = 'stale') OVER (PARTITION BY prefix, run ORDER BY check_time) AS stale_checks
FROM (SELECT *, count(*) FILTER (status = 'healthy') OVER (PARTITION BY prefix ORDER BY check_time) AS run
      FROM verdicts)
