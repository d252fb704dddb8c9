-- Every send with its behaviours in time order.
-- uses: sends, message_behaviors
WITH entries AS (
    SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY happened_first_time NULLS LAST, type) AS slot
    FROM message_behaviors
)
SELECT message_id, coalesce(slot, 0)::INTEGER AS slot, campaign_id, message_type, client_id, channel,
       platform, email_provider, sent_at, created_at, updated_at,
       type, happened_first_time, happened_last_time
FROM sends LEFT JOIN entries USING (message_id)
