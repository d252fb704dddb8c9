-- The distinct terms of each saved search.
SELECT DISTINCT query_id, unnest(regexp_extract_all(lower(keywords), '[\p{L}\p{Nd}]+')) AS term
FROM search_queries
