-- The views of each product within each session.
-- uses: shop_events
SELECT user_id, user_session, product_id, min(brand) AS brand, count(*) AS views
FROM shop_events
WHERE event_type = 'view' AND user_session IS NOT NULL
GROUP BY ALL
