-- From each message to its client.
-- uses: sends
SELECT message_id, client_id, 'SENT_TO' AS edge_type, email_provider, platform, sent_at FROM sends
