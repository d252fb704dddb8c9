-- Each friendship once, smaller id first.
SELECT DISTINCT least(f.friend1, f.friend2) AS friend1, greatest(f.friend1, f.friend2) AS friend2
FROM raw_friends f
