-- The fewest friendships between each user and a buyer.
-- uses: friendship_edges
WITH RECURSIVE reached(user_id, hops, nearest_buyer_id) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, 0, user_id FROM raw_messages WHERE is_purchased
    UNION ALL (
        SELECT friend_id, min(hops) + 1, min(nearest_buyer_id)
        FROM reached JOIN friendship_edges USING (user_id)
        WHERE friend_id NOT IN (SELECT user_id FROM recurring.reached)
        GROUP BY friend_id
    )
)
SELECT * FROM (SELECT DISTINCT user_id FROM friendship_edges) FULL JOIN reached USING (user_id)
