-- The clients whose id digits and user columns do not all name the same user.
-- uses: client_registry
WITH claims AS (
    SELECT client_id, user_id FROM raw_messages UNION SELECT client_id, user_id FROM raw_first_purchases
)
SELECT client_id, user_id AS owner_user_id,
       try_cast(substr(client_id::VARCHAR, 10, 9) AS BIGINT) AS digit_user_id, claimed_users
FROM client_registry
JOIN (SELECT client_id, count(*) AS claimed_users FROM claims GROUP BY client_id) USING (client_id)
WHERE digit_user_id IS DISTINCT FROM owner_user_id OR claimed_users > 1
