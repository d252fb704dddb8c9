-- For each foreign key, the list of the child's values and the list of the parent's.
-- uses: table_sizes
SELECT 'product_cards' AS child_table, 'product_pk' AS child_column, 'products' AS parent_table,
       ARRAY(SELECT product_pk::VARCHAR FROM product_cards) AS children,
       ARRAY(SELECT product_pk::VARCHAR FROM product_catalog) AS parents
UNION ALL SELECT 'events', 'product_card_pk', 'product_cards',
       ARRAY(SELECT product_card_pk FROM event_facts), ARRAY(SELECT product_card_pk FROM product_cards)
UNION ALL SELECT 'events', 'user_id', 'users',
       ARRAY(SELECT user_id FROM event_facts), ARRAY(SELECT user_id FROM user_registry)
UNION ALL SELECT 'friends', 'friend1', 'users',
       ARRAY(SELECT friend1 FROM canonical_friends), ARRAY(SELECT user_id FROM user_registry)
UNION ALL SELECT 'friends', 'friend2', 'users',
       ARRAY(SELECT friend2 FROM canonical_friends), ARRAY(SELECT user_id FROM user_registry)
UNION ALL SELECT 'messages', 'campaign_id', 'campaigns',
       ARRAY(SELECT campaign_id || '/' || message_type FROM message_templates),
       ARRAY(SELECT id || '/' || campaign_type FROM filter_campaigns)
UNION ALL SELECT 'message_sent', 'client_id', 'clients',
       ARRAY(SELECT client_id FROM message_sent), ARRAY(SELECT client_id FROM client_registry)
UNION ALL SELECT 'message_sent', 'id', 'messages',
       ARRAY(SELECT id FROM message_sent), ARRAY(SELECT id FROM message_templates)
UNION ALL SELECT 'message_behaviors', 'message_id', 'message_sent',
       ARRAY(SELECT message_id FROM message_behaviors), ARRAY(SELECT message_id FROM message_sent)
UNION ALL SELECT detail, 'campaign_pk', 'campaigns',
       ARRAY(SELECT campaign_pk FROM split_campaign_tables WHERE table_name = detail),
       ARRAY(SELECT campaign_pk FROM filter_campaigns)
FROM (VALUES ('campaign_bulks'), ('campaign_subjects'), ('campaign_triggers')) listed(detail)
