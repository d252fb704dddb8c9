-- The cards whose code holds every term of a saved search.
-- uses: card_terms, query_terms
SELECT query_id, product_card_pk, product_id, brand, category_code
FROM (SELECT query_id, list(term) AS wanted FROM query_terms GROUP BY query_id)
JOIN card_terms ON list_has_all(terms, wanted)
