-- The acceptable lines of the event feed.
-- uses: csv_fields
SELECT line_no, try_cast(f[1][:19] AS TIMESTAMP) AS event_time, f[2] AS event_type,
       try_cast(f[3] AS BIGINT) AS product_id, try_cast(f[4] AS BIGINT) AS category_id,
       f[5] AS category_code, f[6] AS brand, try_cast(f[7] AS DOUBLE) AS price,
       try_cast(f[8] AS BIGINT) AS user_id, f[9] AS user_session
FROM csv_fields
WHERE feed = 'events' AND len(f) = 9
  AND f[1] = strftime(event_time, '%Y-%m-%d %H:%M:%S UTC')
  AND list_bool_and([regexp_full_match(f[i], '-?\d+(\.0)?') FOR i IN [3, 4, 8]])
  AND (f[7] IS NULL OR regexp_full_match(f[7], '-?\d+(\.\d+)?'))
  AND event_type IS NOT NULL AND product_id IS NOT NULL AND category_id IS NOT NULL AND user_id IS NOT NULL
