-- Every campaign, judged by its own sends only.
-- uses: campaign_sends, buying_pairs
WITH counted AS (
    SELECT campaign_id, campaign_type, client_id AS reached FROM campaign_sends
    UNION ALL BY NAME
    SELECT campaign_id, campaign_type, client_id AS engaged FROM campaign_interactions
    WHERE interaction_type IN ('opened', 'clicked')
    UNION ALL BY NAME
    SELECT campaign_id, campaign_type, user_id AS buyer FROM purchasing_users
    UNION ALL BY NAME
    SELECT campaign_id, type1 AS campaign_type, friend2 AS follower FROM buying_pairs WHERE type1 = type2
)
SELECT campaign_id, campaign_type, count(DISTINCT reached) AS total_messages,
       count(DISTINCT engaged) AS clients_with_interaction, count(DISTINCT buyer) AS users_purchased,
       count(DISTINCT follower) AS friends_who_also_purchased,
       100 * users_purchased / total_messages AS conversion_rate
FROM counted
GROUP BY campaign_id, campaign_type
