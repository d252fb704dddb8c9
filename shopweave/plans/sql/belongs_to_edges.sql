-- From each message to its kept campaign.
-- uses: campaign_sends
SELECT message_id, campaign_pk, 'BELONGS_TO' AS edge_type, created_at, updated_at FROM campaign_sends
