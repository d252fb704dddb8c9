-- The sends that pass their constraints, and whose template and campaign do.
-- uses: sends, loaded_campaigns
SELECT * FROM sends s
SEMI JOIN loaded_campaigns c ON (c.id, c.campaign_type) = (s.campaign_id, s.message_type)
WHERE length(channel) <= 48
  AND regexp_full_match(message_id, '[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}')
