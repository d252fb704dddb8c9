-- The acceptable lines of the campaign feed.
-- uses: csv_fields
SELECT line_no, try_cast(f[1] AS BIGINT) AS id, f[2] AS campaign_type, f[3] AS channel, f[4] AS topic,
       try_cast(f[5] AS TIMESTAMP) AS started_at, try_cast(f[6] AS TIMESTAMP) AS finished_at,
       try_cast(f[7] AS INTEGER) AS total_count, try_cast(f[8] AS BOOLEAN) AS ab_test,
       try_cast(f[9] AS BOOLEAN) AS warmup_mode, try_cast(f[10] AS INTEGER) AS hour_limit,
       try_cast(f[11] AS SMALLINT) AS subject_length,
       try_cast(f[12] AS BOOLEAN) AS subject_with_personalization,
       try_cast(f[13] AS BOOLEAN) AS subject_with_deadline,
       try_cast(f[14] AS BOOLEAN) AS subject_with_emoji,
       try_cast(f[15] AS BOOLEAN) AS subject_with_bonuses,
       try_cast(f[16] AS BOOLEAN) AS subject_with_discount,
       try_cast(f[17] AS BOOLEAN) AS subject_with_saleout,
       try_cast(f[18] AS BOOLEAN) AS is_test, try_cast(f[19] AS SMALLINT) AS position
FROM csv_fields
WHERE feed = 'campaigns' AND len(f) = 19 AND id IS NOT NULL AND campaign_type IS NOT NULL
  AND list_count([total_count, hour_limit, subject_length, position]) = list_count([f[7], f[10], f[11], f[19]])
  AND list_bool_and(
      [regexp_full_match(f[i], '-?\d+(\.0)?') FOR i IN [1, 7, 10, 11, 19]]
      || [regexp_full_match(lower(f[i]), 'true|false') FOR i IN [8, 9, 12, 13, 14, 15, 16, 17, 18]]
      || [regexp_full_match(f[i], '.{19}(\.\d{1,6})?')
          AND f[i][:19] IS NOT DISTINCT FROM try_cast(f[i][:19] AS TIMESTAMP)::VARCHAR
          FOR i IN [5, 6]])
