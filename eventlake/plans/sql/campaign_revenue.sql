WITH purchases AS (
    SELECT DISTINCT event_id, user_id, event_time, metadata['amount'] AS amount, metadata['currency'] AS currency
    FROM bronze_events WHERE event_type = 'purchase' AND event_time IS NOT NULL
), touches AS (
    SELECT user_id, event_time, metadata['campaign'] AS campaign FROM bronze_events
    WHERE campaign <> '' AND user_id NOT IN ('', 'guest')
), credited AS (
    SELECT event_time::DATE AS date,
           (SELECT campaign FROM touches AS t
            WHERE t.user_id = p.user_id AND t.event_time BETWEEN p.event_time - INTERVAL 168 HOUR AND p.event_time
            ORDER BY t.event_time DESC, campaign LIMIT 1) AS campaign,
           CASE WHEN regexp_full_match(amount, '-?\d+(\.\d+)?') THEN amount::DOUBLE END
               * (SELECT usd_per_unit FROM exchange_rates AS r
                  WHERE r.currency = p.currency AND r.currency <> '' AND valid_from <= p.event_time AND usd_per_unit > 0
                  ORDER BY valid_from DESC, rate_id DESC LIMIT 1) AS amount_usd
    FROM purchases AS p
)
SELECT date, campaign, campaign_channel, count(*) AS purchases,
       count(*) FILTER (amount_usd IS NULL) AS unpriced, sum(amount_usd) AS revenue_usd
FROM credited
LEFT JOIN (SELECT name AS campaign, arg_max_null(channel, campaign_id) AS campaign_channel
           FROM campaigns GROUP BY ALL) USING (campaign)
GROUP BY ALL
