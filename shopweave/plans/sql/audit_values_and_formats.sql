-- The raw values that break a rule.
-- uses: repaired_messages
SELECT 'campaign_type_allowed' AS rule, line_no, campaign_type AS bad_value
FROM raw_campaigns WHERE campaign_type NOT IN ('bulk', 'trigger', 'transactional')
UNION ALL SELECT 'campaign_type_length', line_no, campaign_type FROM raw_campaigns WHERE length(campaign_type) > 52
UNION ALL SELECT 'campaign_channel_length', line_no, channel FROM raw_campaigns WHERE length(channel) > 48
UNION ALL SELECT 'message_type_length', line_no, message_type FROM raw_messages WHERE length(message_type) > 52
UNION ALL SELECT 'message_channel_length', line_no, channel FROM raw_messages WHERE length(channel) > 48
UNION ALL
SELECT * FROM (
    SELECT 'message_id_uuid', line_no, message_id AS id FROM repaired_messages
    UNION ALL SELECT 'user_session_uuid', line_no, user_session FROM raw_events
)
WHERE NOT regexp_full_match(id, '[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}')
