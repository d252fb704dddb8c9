-- The acceptable lines of the first-purchase feed.
-- uses: csv_fields
SELECT line_no, try_cast(f[1] AS BIGINT) AS client_id, try_cast(f[2] AS DATE) AS first_purchase_date,
       try_cast(f[3] AS BIGINT) AS user_id, try_cast(f[4] AS SMALLINT) AS user_device_id
FROM csv_fields
WHERE feed = 'first_purchases' AND len(f) = 4
  AND list_bool_and([regexp_full_match(f[i], '-?\d+(\.0)?') FOR i IN [1, 3, 4]])
  AND (f[2] IS NULL OR f[2] = first_purchase_date::VARCHAR)
  AND client_id IS NOT NULL AND user_id IS NOT NULL AND user_device_id IS NOT NULL
