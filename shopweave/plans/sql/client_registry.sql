-- The clients of messages and first purchases; the message row wins.
-- uses: first_purchases
WITH messaged AS (
    SELECT * FROM raw_messages QUALIFY line_no = min(line_no) OVER (PARTITION BY client_id)
)
SELECT client_id, coalesce(m.user_id, p.user_id) AS user_id,
       coalesce(m.user_device_id, p.user_device_id) AS user_device_id, first_purchase_date,
       CASE WHEN m.line_no IS NULL THEN 'first_purchases'
            WHEN p.line_no IS NULL THEN 'messages' ELSE 'both' END AS origin
FROM messaged m FULL JOIN first_purchases p USING (client_id)
