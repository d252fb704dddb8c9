-- The counts that test the modelling assumptions.
-- uses: multi_behavior_messages, inconsistent_client_attributes
WITH labels AS (UNPIVOT raw_campaigns ON channel, campaign_type INTO NAME field VALUE label)
SELECT field AS check_name, label, count(*) AS total FROM labels GROUP BY ALL
UNION ALL SELECT field || '_with_topic', label, count(*) FROM labels WHERE topic IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'channel_with_subject', channel, count(*) FROM raw_campaigns
          WHERE subject_length IS NOT NULL GROUP BY channel
UNION ALL SELECT 'finished_at_not_bulk', 'all', count(finished_at) FROM raw_campaigns
          WHERE campaign_type <> 'bulk'
UNION ALL SELECT 'total_count_not_bulk', 'all', count(total_count) FROM raw_campaigns
          WHERE campaign_type <> 'bulk'
UNION ALL SELECT 'is_test_transactional', 'all', count(is_test) FROM raw_campaigns
          WHERE campaign_type = 'transactional'
UNION ALL SELECT 'position_not_trigger', 'all', count(position) FROM raw_campaigns
          WHERE campaign_type <> 'trigger'
UNION ALL SELECT 'subject_length_multichannel', 'all', count(subject_length) FROM raw_campaigns
          WHERE channel = 'multichannel'
UNION ALL SELECT 'category_filled', 'all', count(category) FROM raw_messages
UNION ALL SELECT 'multi_behavior', 'all', count(*) FROM multi_behavior_messages
UNION ALL SELECT 'mixed_' || attribute, 'all', count(client_id)
          FROM (VALUES ('email_provider'), ('stream'), ('platform')) listed(attribute)
          LEFT JOIN inconsistent_client_attributes USING (attribute) GROUP BY attribute
