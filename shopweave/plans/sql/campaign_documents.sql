-- Every kept campaign with the details that apply to it.
-- uses: split_campaign_tables
SELECT c.id, c.campaign_type, c.channel, c.topic,
       b.campaign_pk IS NOT NULL AS has_bulk_details,
       t.campaign_pk IS NOT NULL AS has_trigger_details,
       s.campaign_pk IS NOT NULL AS has_subject_details,
       b.started_at, b.finished_at, b.total_count, b.warmup_mode, b.hour_limit, b.ab_test,
       s.subject_length, s.subject_with_personalization, s.subject_with_deadline,
       s.subject_with_emoji, s.subject_with_bonuses, s.subject_with_discount, s.subject_with_saleout,
       t.position
FROM split_campaign_tables c
LEFT JOIN split_campaign_tables b ON b.campaign_pk = c.campaign_pk AND b.table_name = 'campaign_bulks'
LEFT JOIN split_campaign_tables s ON s.campaign_pk = c.campaign_pk AND s.table_name = 'campaign_subjects'
LEFT JOIN split_campaign_tables t ON t.campaign_pk = c.campaign_pk AND t.table_name = 'campaign_triggers'
WHERE c.table_name = 'campaigns'
