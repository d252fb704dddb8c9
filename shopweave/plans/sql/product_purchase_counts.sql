-- The purchases of each product.
-- uses: shop_events
SELECT product_pk, count(*) AS total FROM shop_events WHERE event_type = 'purchase' GROUP BY product_pk
