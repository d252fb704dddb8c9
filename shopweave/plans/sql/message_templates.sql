-- The first raw row of each campaign and channel, numbered in source order.
SELECT row_number() OVER (ORDER BY line_no) AS id, campaign_id, message_type, channel,
       created_at, updated_at
FROM raw_messages
WHERE line_no IN (SELECT min(line_no) FROM raw_messages GROUP BY campaign_id, message_type, channel)
