SELECT prefix,
       CASE WHEN data_files = 0 THEN 'missing' WHEN age_minutes > 10 THEN 'stale' ELSE 'healthy' END AS status,
       * EXCLUDE (prefix)
FROM (SELECT prefix, count(path) AS data_files, first(path ORDER BY f.last_modified DESC, path) AS newest_path,
             max(f.last_modified) AS last_modified,
             (epoch_us(TIMESTAMPTZ '2025-03-31 00:00:00+00') - epoch_us(max(f.last_modified))) / 6e7 AS age_minutes
      FROM (VALUES ('bronze/user_events/'), ('bronze/events_raw/'), ('silver/user_metrics/')) AS watched(prefix)
      LEFT JOIN {{data_files}} AS f ON starts_with(path, prefix)
      GROUP BY prefix)
