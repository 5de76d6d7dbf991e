SELECT if(user_id IS NULL, 422, 201) AS status, source, count(*) AS requests,
       count(DISTINCT user_id) AS users,
       count(DISTINCT given_id) + count(user_id) - count(given_id) AS event_ids
FROM ingest_requests LEFT JOIN {{accepted_requests}} USING (request_id)
GROUP BY ALL
