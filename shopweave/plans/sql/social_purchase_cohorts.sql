-- The ten best campaigns over the purchased sends whose user has a buying friend.
-- uses: campaign_sends, friendship_edges
WITH bought AS (
    SELECT *, is_opened IS TRUE OR is_clicked IS TRUE AS engaged FROM campaign_sends WHERE is_purchased
),
social AS (
    SELECT mine.message_id, count(DISTINCT link.friend_id) AS buying_friends
    FROM bought mine
    JOIN friendship_edges link ON link.user_id = mine.digit_user_id
    JOIN bought theirs ON theirs.digit_user_id = link.friend_id AND theirs.campaign_pk = mine.campaign_pk
    GROUP BY mine.message_id
)
SELECT campaign_id, campaign_type, count(DISTINCT client_id) AS total_messages,
       count(DISTINCT client_id) FILTER (engaged) + bool_or(NOT engaged)::INTEGER AS clients_with_interaction,
       count(DISTINCT client_id) FILTER (engaged) AS engaged_clients,
       count(DISTINCT digit_user_id) AS users_purchased,
       arg_min(buying_friends, message_id) AS friends_who_also_purchased,
       100 * users_purchased / total_messages AS conversion_rate
FROM bought JOIN social USING (message_id)
GROUP BY campaign_id, campaign_type
ORDER BY conversion_rate DESC, campaign_id, campaign_type
LIMIT 10
