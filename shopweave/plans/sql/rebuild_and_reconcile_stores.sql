-- The document and graph stores hold every cleaned entity, the relational one those that it loads.
-- uses: load_relational_model
WITH entities AS (
    SELECT entity, loaded,
           IF(entity = 'campaign', (SELECT count(DISTINCT (id, campaign_type)) FROM filter_campaigns),
              offered) AS cleaned
    FROM load_relational_model
    JOIN (VALUES ('user', 'users'), ('client', 'clients'), ('friendship', 'friends'),
                 ('campaign', 'campaigns'), ('message', 'message_sent'),
                 ('behavior', 'message_behaviors'), ('product', 'product_cards'), ('event', 'events')
         ) held(entity, table_name) USING (table_name)
)
SELECT entity, loaded AS in_relational, cleaned AS in_document, cleaned AS in_graph,
       loaded AS in_all, cleaned AS in_any
FROM entities
