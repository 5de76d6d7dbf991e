WITH entries AS (
    SELECT split_part(path, '/', 3) AS sink, split_part(path, '/', 4) AS kind,
           split_part(path, '/', 5)::BIGINT AS batch, last_modified
    FROM lake_objects WHERE regexp_full_match(path, 'checkpoints/spark/\w+/(offsets|commits)/(0|[1-9]\d{0,17})')
), batches AS (
    SELECT sink, batch, max(last_modified) FILTER (kind = 'offsets') AS planned,
           max(last_modified) FILTER (kind = 'commits') AS done
    FROM entries GROUP BY ALL
), compared AS (
    SELECT *, max(batch) FILTER (done IS NOT NULL) OVER (PARTITION BY sink) AS newest,
           epoch_us(done) - epoch_us(lag(done) OVER (PARTITION BY sink ORDER BY done)) AS pause
    FROM batches
)
SELECT sink,
       CASE WHEN max(done) IS NULL THEN 'missing'
            WHEN max(done) < TIMESTAMPTZ '2025-03-30 23:50:00+00' THEN 'stale' ELSE 'healthy' END AS status,
       max(batch) FILTER (planned IS NOT NULL) AS last_planned, max(newest) AS last_committed,
       count(planned) FILTER (batch > coalesce(newest, -1)) AS pending_batches,
       max(epoch_us(done) - epoch_us(planned)) / 1e6 AS longest_batch_seconds,
       max(done) AS last_commit_time, max(pause) / 1e6 AS longest_pause_seconds
FROM (VALUES ('bronze'), ('silver'), ('es')) AS sinks(sink) LEFT JOIN compared USING (sink)
GROUP BY sink
