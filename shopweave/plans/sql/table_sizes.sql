-- The number of rows of each relational table.
-- uses: user_registry, client_registry, canonical_friends, product_catalog, product_cards
-- uses: event_facts, message_templates, message_sent, message_behaviors, split_campaign_tables
SELECT 'users' AS table_name, count(*) AS row_count FROM user_registry
UNION ALL SELECT 'clients', count(*) FROM client_registry
UNION ALL SELECT 'friends', count(*) FROM canonical_friends
UNION ALL SELECT 'products', count(*) FROM product_catalog
UNION ALL SELECT 'product_cards', count(*) FROM product_cards
UNION ALL SELECT 'events', count(*) FROM event_facts
UNION ALL SELECT 'messages', count(*) FROM message_templates
UNION ALL SELECT 'message_sent', count(*) FROM message_sent
UNION ALL SELECT 'message_behaviors', count(*) FROM message_behaviors
UNION ALL
SELECT table_name, count(campaign_pk)
FROM (VALUES ('campaigns'), ('campaign_bulks'), ('campaign_subjects'), ('campaign_triggers')) listed(table_name)
LEFT JOIN split_campaign_tables USING (table_name)
GROUP BY table_name
