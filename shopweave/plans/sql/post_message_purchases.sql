-- The distinct products that a campaign's recipients bought after one of its sends.
-- uses: campaign_sends, client_registry, shop_events
SELECT s.campaign_id, owner.user_id, count(DISTINCT e.product_pk) AS purchased_products
FROM campaign_sends s
JOIN client_registry owner USING (client_id)
JOIN shop_events e ON e.user_id = owner.user_id AND e.event_type = 'purchase' AND e.event_time > s.sent_at
GROUP BY ALL
