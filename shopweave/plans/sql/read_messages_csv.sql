-- The acceptable lines of the message feed.
-- uses: csv_fields
SELECT line_no, f[2] AS message_id, try_cast(f[3] AS BIGINT) AS campaign_id, f[4] AS message_type,
       try_cast(f[5] AS BIGINT) AS client_id, f[6] AS channel, f[8] AS platform, f[9] AS email_provider,
       t[12] AS sent_at,
       f[13] = 't' AS is_opened, t[14] AS opened_first_time_at, t[15] AS opened_last_time_at,
       f[16] = 't' AS is_clicked, t[17] AS clicked_first_time_at, t[18] AS clicked_last_time_at,
       f[19] = 't' AS is_unsubscribed, t[20] AS unsubscribed_at,
       f[21] = 't' AS is_hard_bounced, t[22] AS hard_bounced_at,
       f[23] = 't' AS is_soft_bounced, t[24] AS soft_bounced_at,
       f[25] = 't' AS is_complained, t[26] AS complained_at,
       f[27] = 't' AS is_blocked, t[28] AS blocked_at,
       f[29] = 't' AS is_purchased, t[30] AS purchased_at,
       t[31] AS created_at, t[32] AS updated_at,
       try_cast(f[33] AS BIGINT) AS user_id, try_cast(f[34] AS SMALLINT) AS user_device_id
FROM (SELECT *, [try_cast(field AS TIMESTAMP) FOR field IN f] AS t FROM csv_fields)
WHERE feed = 'messages' AND len(f) = 34
  AND list_count([f[2], f[4], f[6], f[12], f[31], f[32]]) = 6
  AND list_count([campaign_id, client_id, user_id, user_device_id]) = 4
  AND list_bool_and(
      [regexp_full_match(f[i], '-?\d+(\.0)?') FOR i IN [3, 5, 33, 34]]
      || [regexp_full_match(f[i], '[tf]') FOR i IN [13, 16, 19, 21, 23, 25, 27, 29]]
      || [regexp_full_match(f[i], '.{19}(\.\d{1,6})?')
          AND f[i][:19] IS NOT DISTINCT FROM (t[i]::VARCHAR)[:19]
          FOR i IN [12, 14, 15, 17, 18, 20, 22, 24, 26, 28, 30, 31, 32]])
