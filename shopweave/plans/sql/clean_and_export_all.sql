-- The number of rows of each exported dataset.
-- uses: table_sizes, node_counts, load_property_graph
SELECT 'relational' AS model, table_name AS dataset, row_count FROM table_sizes
UNION ALL
SELECT 'document', collection, row_count
FROM table_sizes
JOIN (VALUES ('users', 'users'), ('friends', 'friends'), ('campaigns', 'campaigns'),
             ('messages', 'message_sent'), ('products', 'product_cards'), ('events', 'events')
     ) alike(collection, table_name) USING (table_name)
UNION ALL SELECT 'graph', label, nodes FROM node_counts
UNION ALL SELECT 'graph', edge_type, edges FROM load_property_graph
