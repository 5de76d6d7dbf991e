SELECT p.dataset, p.value AS partition_value,
       CASE WHEN regexp_full_match(p.value, '\d{4}-\d\d-\d\d') AND p.value >= '0001'
            THEN try_cast(p.value AS DATE) END AS date,
       count(*) AS files, sum(size_bytes)::BIGINT AS total_bytes, max(size_bytes) AS largest_bytes,
       count(*) FILTER (size_bytes < 1048576) AS small_files,
       min(last_modified) AS first_written, max(last_modified) AS last_written
FROM (SELECT *, regexp_extract(path, '(?s)^(.+)/date=([^/]*)/[^/]+$', ['dataset', 'value']) AS p FROM {{data_files}})
WHERE p.dataset <> ''
GROUP BY p.dataset, p.value
