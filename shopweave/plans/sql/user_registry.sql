-- Every user id of the inputs.
-- uses: first_purchases
SELECT user_id FROM raw_messages
UNION SELECT user_id FROM raw_events
UNION SELECT user_id FROM first_purchases
UNION SELECT friend1 FROM raw_friends
UNION SELECT friend2 FROM raw_friends
