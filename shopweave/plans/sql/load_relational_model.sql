-- The rows of each table that pass its constraints and have a loaded parent.
-- uses: table_sizes, loaded_campaigns, loaded_sends
WITH details AS (SELECT * FROM split_campaign_tables SEMI JOIN loaded_campaigns USING (campaign_pk)),
valid_templates AS (
    SELECT * FROM message_templates t
    SEMI JOIN loaded_campaigns c ON (c.id, c.campaign_type) = (t.campaign_id, t.message_type)
    WHERE length(channel) <= 48
),
valid(table_name, valid_rows) AS (
    SELECT 'campaigns', count(*) FROM loaded_campaigns
    UNION ALL SELECT 'campaign_bulks', count(total_count) FROM details
    UNION ALL SELECT 'campaign_subjects', count(*) FROM details WHERE COLUMNS('^subject_') IS NOT NULL
    UNION ALL SELECT 'campaign_triggers', count(position) FROM details
    UNION ALL SELECT 'messages', count(*) FROM valid_templates
    UNION ALL SELECT 'message_sent', count(*) FROM loaded_sends
    UNION ALL SELECT 'message_behaviors', count(happened_first_time)
              FROM message_behaviors SEMI JOIN loaded_sends USING (message_id)
    UNION ALL SELECT 'events', count(price) FROM event_facts
              WHERE regexp_full_match(user_session, '[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}')
)
SELECT table_name, row_count AS offered, coalesce(valid_rows, row_count) AS loaded,
       offered - loaded AS rejected
FROM table_sizes LEFT JOIN valid USING (table_name)
