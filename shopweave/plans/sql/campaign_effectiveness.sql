-- The ten campaigns that convert best, with activity matched by campaign id alone.
-- uses: campaign_sends, buying_pairs
SELECT campaign_id, campaign_type,
       count(DISTINCT client_id) AS total_messages,
       count(DISTINCT client_id) FILTER ((campaign_id, client_id) IN (
           SELECT (campaign_id, client_id) FROM campaign_interactions
           WHERE interaction_type IN ('opened', 'clicked'))) AS clients_with_interaction,
       count(DISTINCT digit_user_id) FILTER ((campaign_id, digit_user_id) IN (
           SELECT (campaign_id, user_id) FROM purchasing_users)) AS users_purchased,
       count(DISTINCT digit_user_id) FILTER ((campaign_id, digit_user_id) IN (
           SELECT (campaign_id, friend2) FROM buying_pairs)) AS friends_who_also_purchased,
       100 * users_purchased / total_messages AS conversion_rate
FROM campaign_sends
GROUP BY campaign_id, campaign_type
ORDER BY conversion_rate DESC, campaign_id, campaign_type
LIMIT 10
