-- The products that share a term with a saved search, ranked by the share of their code.
-- uses: term_postings, query_terms
WITH hits AS (
    SELECT query_id, product_pk, sum(tf) / max(doc_len) AS score
    FROM query_terms JOIN term_postings USING (term) GROUP BY ALL
)
SELECT query_id, product_pk, product_id, brand, category_id, category_code, score,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, product_pk) AS place
FROM hits JOIN product_documents USING (product_pk)
