-- Each purchase credited to the buyer's latest send of the 30 days before it.
-- uses: campaign_sends, shop_events
WITH credited AS (
    SELECT campaign_id, campaign_type, e.user_id, price
    FROM shop_events e
    LEFT JOIN campaign_sends s
      ON s.user_id = e.user_id AND sent_at < event_time AND event_time <= sent_at + to_days(30)
    WHERE event_type = 'purchase'
    QUALIFY row_number() OVER (PARTITION BY e.line_no ORDER BY sent_at DESC, s.line_no) = 1
)
SELECT campaign_id, campaign_type, count(*) AS purchases, count(DISTINCT user_id) AS buyers,
       fsum(coalesce(price, 0)) AS revenue
FROM credited
GROUP BY ALL
