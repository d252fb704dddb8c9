-- The number of nodes of each label.
-- uses: graph_nodes
SELECT label, count(node_id) AS nodes
FROM (VALUES ('user'), ('client'), ('campaign'), ('message'), ('product')) listed(label)
LEFT JOIN graph_nodes USING (label)
GROUP BY label
