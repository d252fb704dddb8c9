-- The behaviours on raw rows that lie within 30 days of the send and the campaign's running time.
-- uses: row_behaviors, filter_campaigns
SELECT line_no, client_id, campaign_id, campaign_type,
       happened_first_time AS interaction_time, type AS interaction_type
FROM raw_messages
JOIN row_behaviors USING (line_no)
JOIN filter_campaigns kept ON (kept.id, campaign_type) = (campaign_id, message_type)
WHERE interaction_time >= greatest(sent_at, if(campaign_type = 'bulk', started_at, NULL))
  AND interaction_time <= least(
          sent_at + to_days(30),
          if(campaign_type = 'bulk', coalesce(finished_at, TIMESTAMP '2024-03-01'), NULL))
