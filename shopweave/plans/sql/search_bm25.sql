-- The products that share a term with a saved search, scored by BM25.
-- uses: bm25_weights, query_terms
SELECT query_id, product_pk, brand, sum(weight) AS score
FROM query_terms JOIN bm25_weights USING (term) JOIN product_documents USING (product_pk)
GROUP BY ALL
