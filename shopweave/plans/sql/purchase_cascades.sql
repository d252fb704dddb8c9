-- The longest chain of earlier-buying friends that ends at each buyer, and the smallest start.
-- uses: sends, friendship_edges
WITH RECURSIVE buyers AS (
    SELECT campaign_id, message_type, user_id, min(purchased_at) AS bought_at
    FROM sends WHERE is_purchased AND purchased_at IS NOT NULL GROUP BY ALL
),
steps AS (
    SELECT earlier.campaign_id, earlier.message_type, earlier.user_id, friend_id
    FROM buyers earlier
    JOIN friendship_edges USING (user_id)
    JOIN buyers later ON later.user_id = friend_id AND later.bought_at > earlier.bought_at
     AND later.campaign_id = earlier.campaign_id AND later.message_type = earlier.message_type
),
chains AS (
    SELECT campaign_id, message_type, user_id, 0 AS depth, user_id AS origin_user_id
    FROM buyers
    ANTI JOIN (SELECT campaign_id, message_type, friend_id AS user_id FROM steps)
        USING (campaign_id, message_type, user_id)
    UNION
    SELECT campaign_id, message_type, friend_id, depth + 1, origin_user_id
    FROM chains JOIN steps USING (campaign_id, message_type, user_id)
)
SELECT campaign_id, message_type, user_id, bought_at, max(depth) AS depth, min(origin_user_id) AS origin_user_id
FROM buyers JOIN chains USING (campaign_id, message_type, user_id)
GROUP BY ALL
