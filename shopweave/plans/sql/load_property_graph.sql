-- How each edge type links the nodes at its two ends.
-- uses: canonical_friends, ownership_edges, sent_to_edges, belongs_to_edges, behavior_edges
-- uses: interaction_edges, campaign_detail_edges, node_counts
WITH ends(edge_type, start_id, end_id) AS (
    SELECT 'FRIENDSHIP', friend1::VARCHAR, friend2::VARCHAR FROM canonical_friends
    UNION ALL SELECT edge_type, user_id::VARCHAR, client_id::VARCHAR FROM ownership_edges
    UNION ALL SELECT edge_type, message_id, client_id::VARCHAR FROM sent_to_edges
    UNION ALL SELECT edge_type, message_id, campaign_pk::VARCHAR FROM belongs_to_edges
    UNION ALL SELECT edge_type, client_id::VARCHAR, message_id FROM behavior_edges
    UNION ALL SELECT edge_type, user_id::VARCHAR, product_pk::VARCHAR FROM interaction_edges
    UNION ALL SELECT edge_type, start_pk::VARCHAR, end_pk::VARCHAR FROM campaign_detail_edges
),
edge_types(edge_type, start_label, end_label) AS (VALUES
    ('FRIENDSHIP', 'user', 'user'),
    ('OWNS', 'user', 'client'),
    ('SENT_TO', 'message', 'client'),
    ('BELONGS_TO', 'message', 'campaign'),
    ('DO_BEHAVIOR', 'client', 'message'),
    ('INTERACTED_WITH', 'user', 'product'),
    ('HAS_BULK_DETAILS', 'campaign', 'campaign'),
    ('HAS_SUBJECT_DETAILS', 'campaign', 'campaign'),
    ('HAS_TRIGGER_DETAILS', 'campaign', 'campaign')
)
SELECT edge_type, start_label, end_label, count(start_id) AS edges,
       count(DISTINCT start_id) AS start_nodes, count(DISTINCT end_id) AS end_nodes,
       max(s.nodes) - start_nodes AS unlinked_starts, max(e.nodes) - end_nodes AS unlinked_ends
FROM edge_types
LEFT JOIN ends USING (edge_type)
JOIN node_counts s ON s.label = start_label
JOIN node_counts e ON e.label = end_label
GROUP BY edge_type, start_label, end_label
