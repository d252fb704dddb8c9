-- The five node sets, stacked.
-- uses: user_registry, client_registry, filter_campaigns, sends, product_documents
SELECT label, node_id, first_purchase_date, campaign_id, campaign_type, message_type, channel, topic,
       product_id, brand, category_id, category_code
FROM (
    SELECT 'user' AS label, user_id::VARCHAR AS node_id FROM user_registry
    UNION ALL BY NAME
    SELECT 'client' AS label, client_id::VARCHAR AS node_id, first_purchase_date FROM client_registry
    UNION ALL BY NAME
    SELECT 'campaign' AS label, campaign_pk::VARCHAR AS node_id, id AS campaign_id, campaign_type, channel, topic
    FROM filter_campaigns
    UNION ALL BY NAME
    SELECT 'message' AS label, message_id AS node_id, campaign_id, message_type, channel FROM sends
    UNION ALL BY NAME
    SELECT 'product' AS label, product_pk::VARCHAR AS node_id, * FROM product_documents
)
