-- The users with a credited purchase under each campaign.
-- uses: campaign_interactions
SELECT try_cast(substr(client_id::VARCHAR, 10, 9) AS BIGINT) AS user_id, campaign_id, campaign_type
FROM campaign_interactions
WHERE interaction_type = 'purchased'
GROUP BY ALL
