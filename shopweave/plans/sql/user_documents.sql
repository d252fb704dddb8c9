-- Every user with their devices by client id.
-- uses: user_registry, client_registry
SELECT user_id, (count(client_id) OVER (PARTITION BY user_id ORDER BY client_id))::INTEGER AS slot,
       client_id, user_device_id, first_purchase_date
FROM user_registry LEFT JOIN client_registry USING (user_id)
