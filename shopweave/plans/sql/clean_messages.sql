-- The main columns of every send, with its number of raw copies.
-- uses: sends
SELECT message_id, line_no, copies, campaign_id, message_type, channel, client_id, user_id,
       platform, email_provider, sent_at, is_opened, is_clicked, is_purchased, created_at, updated_at
FROM sends
