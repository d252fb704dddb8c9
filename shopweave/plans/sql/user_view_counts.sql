-- Each user's views of each product.
-- uses: shop_events
SELECT user_id, product_pk, count(*) AS views FROM shop_events WHERE event_type = 'view' GROUP BY ALL
