-- The count of each term in each product's code.
-- uses: product_documents
WITH occurrences AS (
    SELECT product_pk, unnest(terms) AS term, len(terms) AS doc_len
    FROM (SELECT *, regexp_extract_all(lower(category_code), '[\p{L}\p{Nd}]+') AS terms FROM product_documents)
)
SELECT product_pk, term, count(*)::INTEGER AS tf, doc_len::INTEGER AS doc_len FROM occurrences GROUP BY ALL
