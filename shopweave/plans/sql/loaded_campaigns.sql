-- The kept campaigns that pass the table's constraints, each id and type under its lowest key.
-- uses: filter_campaigns
SELECT * FROM filter_campaigns
WHERE campaign_type IN ('bulk', 'trigger', 'transactional') AND length(channel) <= 48
QUALIFY campaign_pk = min(campaign_pk) OVER (PARTITION BY id, campaign_type)
