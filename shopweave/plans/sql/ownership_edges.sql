-- From each user to their clients.
-- uses: client_registry
SELECT user_id, client_id, 'OWNS' AS edge_type FROM client_registry
