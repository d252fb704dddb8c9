-- From a user to a product, once per event.
-- uses: shop_events
SELECT user_id, product_pk, 'INTERACTED_WITH' AS edge_type, event_time, event_type, user_session, price
FROM shop_events
