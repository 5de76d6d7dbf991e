SELECT * FROM lake_objects WHERE suffix(path, '.parquet') AND NOT regexp_matches(path, '(^|/)[_.]')
