-- The ten campaigns that convert best, judged only by rows that pass the relational constraints.
-- uses: loaded_sends, message_behaviors, canonical_friends
WITH sent AS (
    SELECT s.message_id, s.campaign_id, c.campaign_type, s.client_id, s.sent_at, c.started_at,
           coalesce(c.finished_at, TIMESTAMP '2024-03-01') AS finished_at, c.total_count,
           try_cast(substr(client_id::VARCHAR, 10, 9) AS BIGINT) AS user_id
    FROM loaded_sends s
    JOIN loaded_campaigns c ON (c.id, c.campaign_type) = (s.campaign_id, s.message_type)
),
counted AS (
    SELECT * FROM sent JOIN message_behaviors USING (message_id)
    WHERE happened_first_time BETWEEN sent_at AND sent_at + INTERVAL 30 DAY
      AND (campaign_type <> 'bulk'
           OR total_count IS NOT NULL AND happened_first_time BETWEEN started_at AND finished_at)
),
buyers AS (SELECT DISTINCT campaign_id, user_id FROM counted WHERE type = 'purchased'),
followers AS (
    SELECT one.campaign_id, friend2
    FROM canonical_friends
    JOIN buyers one ON one.user_id = friend1
    JOIN buyers other ON other.user_id = friend2 AND other.campaign_id = one.campaign_id
)
SELECT campaign_id, campaign_type,
       count(DISTINCT client_id) AS total_messages,
       count(DISTINCT client_id) FILTER ((campaign_id, client_id) IN (
           SELECT (campaign_id, client_id) FROM counted
           WHERE type IN ('opened', 'clicked'))) AS clients_with_interaction,
       count(DISTINCT user_id) FILTER ((campaign_id, user_id) IN (
           SELECT (campaign_id, user_id) FROM buyers)) AS users_purchased,
       count(DISTINCT user_id) FILTER ((campaign_id, user_id) IN (
           SELECT (campaign_id, friend2) FROM followers)) AS friends_who_also_purchased,
       100 * users_purchased / total_messages AS conversion_rate
FROM sent
GROUP BY campaign_id, campaign_type
ORDER BY conversion_rate DESC, campaign_id, campaign_type
LIMIT 10
