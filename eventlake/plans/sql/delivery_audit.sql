SELECT event_id, requests, first_received, coalesce(logged, 0) AS messages, first_appended,
       CASE WHEN logged > requests THEN 'repeated' WHEN logged > 0 THEN 'delivered'
            WHEN first_received <= (SELECT max(appended_at) FROM topic_messages) THEN 'lost'
            ELSE 'pending' END AS status
FROM (SELECT given_id AS event_id, count(*) AS requests, min(received_at) AS first_received
      FROM {{accepted_requests}} WHERE given_id IS NOT NULL GROUP BY ALL)
LEFT JOIN (SELECT event_id, count(*) AS logged, min(appended_at) AS first_appended
           FROM {{decoded_messages}} GROUP BY ALL) USING (event_id)
