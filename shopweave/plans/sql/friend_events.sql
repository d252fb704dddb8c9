-- Every event of every friend of each user.
-- uses: shop_events, friendship_edges
SELECT link.user_id, link.stored, product_pk, brand, event_type
FROM friendship_edges link JOIN shop_events e ON e.user_id = link.friend_id
