-- The acceptable lines of the friendship feed.
-- uses: csv_fields
SELECT line_no, try_cast(f[1] AS BIGINT) AS friend1, try_cast(f[2] AS BIGINT) AS friend2
FROM csv_fields
WHERE feed = 'friends' AND len(f) = 2
  AND list_bool_and([regexp_full_match(field, '-?\d+(\.0)?') FOR field IN f])
  AND friend1 IS NOT NULL AND friend2 IS NOT NULL
