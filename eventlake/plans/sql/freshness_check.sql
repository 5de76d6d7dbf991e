SELECT CASE WHEN objects = 0 THEN 'missing' WHEN age_minutes > 10 THEN 'stale' ELSE 'healthy' END AS status, *
FROM (SELECT count(*) AS objects, first(path ORDER BY o.last_modified DESC, path) AS newest_path,
             max(o.last_modified) AS last_modified,
             (epoch_us(TIMESTAMPTZ '2025-03-31 00:00:00+00') - epoch_us(max(o.last_modified))) / 6e7 AS age_minutes
      FROM lake_objects AS o WHERE starts_with(path, 'silver/user_metrics/'))
