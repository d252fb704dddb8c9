-- The conversion of each campaign's recipients with and without a buying friend.
-- uses: campaign_sends, purchasing_users, friendship_edges
WITH recipients AS (
    SELECT DISTINCT campaign_id, campaign_type, digit_user_id AS user_id
    FROM campaign_sends WHERE digit_user_id IS NOT NULL
),
exposed AS (
    SELECT DISTINCT campaign_id, campaign_type, friend_id AS user_id, true AS is_exposed
    FROM purchasing_users buyer JOIN friendship_edges USING (user_id) WHERE friend_id <> buyer.user_id
)
SELECT campaign_id, campaign_type, is_exposed IS TRUE AS has_buying_friend,
       count(*) AS recipients, count(bought) AS buyers, 100 * count(bought) / count(*) AS conversion_rate
FROM recipients
LEFT JOIN exposed USING (campaign_id, campaign_type, user_id)
LEFT JOIN (SELECT *, true AS bought FROM purchasing_users) USING (campaign_id, campaign_type, user_id)
GROUP BY ALL
