-- The three searches for 'electronics.smartphone', stacked.
-- uses: card_terms, bm25_weights
WITH scores AS (
    SELECT product_pk, sum(tf) / max(doc_len) AS term_share, sum(weight) AS bm25
    FROM term_postings JOIN bm25_weights USING (product_pk, term)
    WHERE term IN ('electronics', 'smartphone')
    GROUP BY product_pk
)
SELECT section, product_pk, product_id, brand, category_code, score
FROM (UNPIVOT scores ON term_share, bm25 INTO NAME section VALUE score)
JOIN product_documents USING (product_pk)
UNION ALL
SELECT 'all_terms', product_card_pk, product_id, brand, category_code, NULL
FROM card_terms WHERE list_has_all(terms, ['electronics', 'smartphone'])
