SELECT log_partition, log_offset, event_id, event_type, event_time, cutoff
FROM {{hourly_deliveries}}
WHERE late
