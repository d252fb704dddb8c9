-- The friends, views and friends' interests of user 123, stacked.
-- uses: friend_events, user_view_counts
SELECT 'friends' AS section, friend_id AS item_id, NULL::BIGINT AS score
FROM friendship_edges WHERE user_id = 123 AND stored
UNION ALL SELECT 'views', product_pk, views FROM user_view_counts WHERE user_id = 123
UNION ALL SELECT 'friend_interest', product_pk, count(*) FROM friend_events WHERE user_id = 123
          GROUP BY product_pk
