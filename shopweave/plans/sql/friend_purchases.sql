-- The larger id of each pair of buying friends.
-- uses: buying_pairs
SELECT friend2 AS friend_user_id, campaign_id, type1 AS campaign_type FROM buying_pairs GROUP BY ALL
