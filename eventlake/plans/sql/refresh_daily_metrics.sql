SELECT event_time::DATE AS date, event_type, count(*) AS events, count(DISTINCT user_id) AS users,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END AS change
FROM (SELECT event_time, event_type, user_id, false AS is_new FROM bronze_events
      UNION ALL
      SELECT event_time, event_type, user_id, true FROM {{decoded_messages}})
WHERE event_time IS NOT NULL
GROUP BY ALL
