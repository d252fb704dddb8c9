-- Friends, smaller id first, who both bought under one campaign id, with the type of each purchase.
-- uses: purchasing_users, canonical_friends
SELECT campaign_id, friend1, low.campaign_type AS type1, friend2, high.campaign_type AS type2
FROM purchasing_users low
JOIN purchasing_users high USING (campaign_id)
JOIN canonical_friends ON friend1 = low.user_id AND friend2 = high.user_id
