SELECT log_partition, log_offset, event_id,
       CASE WHEN coalesce(event_id, '') = '' THEN 'no_id'
            WHEN stored > 0 THEN 'present'
            WHEN row_number() OVER (PARTITION BY event_id ORDER BY appended_at, log_partition, log_offset) = 1
            THEN 'inserted' ELSE 'repeat' END AS action,
       CASE WHEN event_id <> '' THEN coalesce(stored, 1) END AS bronze_rows
FROM {{decoded_messages}}
LEFT JOIN (SELECT event_id, count(*) AS stored FROM bronze_events GROUP BY ALL) USING (event_id)
