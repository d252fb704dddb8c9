-- The rows that go with sms campaigns, complainers and uncategorised products.
-- uses: table_sizes
WITH gone_campaigns AS (SELECT * FROM filter_campaigns WHERE channel = 'sms'),
gone_clients AS (
    SELECT * FROM client_registry WHERE client_id IN (SELECT client_id FROM sends WHERE is_complained)
),
gone_users AS (SELECT DISTINCT user_id FROM gone_clients),
gone_products AS (SELECT product_pk FROM product_catalog WHERE category_code IS NULL),
gone_cards AS (SELECT product_card_pk FROM product_cards SEMI JOIN gone_products USING (product_pk)),
gone_templates AS (
    SELECT id FROM message_templates t
    SEMI JOIN gone_campaigns c ON (c.id, c.campaign_type) = (t.campaign_id, t.message_type)
),
gone_sends AS (
    SELECT message_id FROM message_sent
    WHERE id IN (FROM gone_templates) OR client_id IN (SELECT client_id FROM gone_clients)
),
gone(table_name, gone_rows) AS (
    SELECT table_name, count(*) FROM split_campaign_tables SEMI JOIN gone_campaigns USING (campaign_pk)
    GROUP BY table_name
    UNION ALL SELECT 'clients', count(*) FROM gone_clients
    UNION ALL SELECT 'users', count(*) FROM gone_users
    UNION ALL SELECT 'products', count(*) FROM gone_products
    UNION ALL SELECT 'product_cards', count(*) FROM gone_cards
    UNION ALL SELECT 'messages', count(*) FROM gone_templates
    UNION ALL SELECT 'message_sent', count(*) FROM gone_sends
    UNION ALL SELECT 'message_behaviors', count(*) FROM message_behaviors SEMI JOIN gone_sends USING (message_id)
    UNION ALL SELECT 'friends', count(*) FROM canonical_friends
              WHERE friend1 IN (FROM gone_users) OR friend2 IN (FROM gone_users)
    UNION ALL SELECT 'events', count(*) FROM event_facts
              WHERE user_id IN (FROM gone_users) OR product_card_pk IN (FROM gone_cards)
)
SELECT table_name, row_count AS rows_before, coalesce(gone_rows, 0) AS rows_deleted,
       rows_before - rows_deleted AS rows_after
FROM table_sizes LEFT JOIN gone USING (table_name)
