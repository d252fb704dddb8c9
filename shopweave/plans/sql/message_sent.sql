-- Every send with the id of its template.
-- uses: sends, message_templates
SELECT message_id, t.id, client_id, email_provider, platform, sent_at
FROM sends JOIN message_templates t USING (campaign_id, message_type, channel)
