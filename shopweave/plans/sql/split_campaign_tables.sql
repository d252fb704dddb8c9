-- The campaign table and its three detail tables, stacked.
-- uses: filter_campaigns
SELECT 'campaigns' AS table_name, campaign_pk, id, campaign_type, channel, topic
FROM filter_campaigns
UNION ALL BY NAME
SELECT 'campaign_bulks' AS table_name, campaign_pk, started_at, finished_at, total_count,
       warmup_mode, hour_limit, ab_test
FROM filter_campaigns WHERE campaign_type = 'bulk'
UNION ALL BY NAME
SELECT 'campaign_subjects' AS table_name, campaign_pk, COLUMNS('^subject_')
FROM filter_campaigns WHERE coalesce(channel, '') NOT IN ('sms', 'multichannel')
UNION ALL BY NAME
SELECT 'campaign_triggers' AS table_name, campaign_pk, position
FROM filter_campaigns WHERE campaign_type = 'trigger'
