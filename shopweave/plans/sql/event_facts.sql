-- The distinct events, numbered in source order.
-- uses: shop_events
SELECT row_number() OVER (ORDER BY line_no) AS event_id, product_pk AS product_card_pk, user_id,
       event_time, event_type, user_session, price
FROM shop_events
