-- The sends of kept campaigns, with the user that the client id's digits name.
-- uses: sends, filter_campaigns
SELECT s.*, c.campaign_pk, c.campaign_type,
       try_cast(substr(client_id::VARCHAR, 10, 9) AS BIGINT) AS digit_user_id
FROM sends s JOIN filter_campaigns c ON (c.id, c.campaign_type) = (s.campaign_id, s.message_type)
