-- The cards whose first code is not their product's most frequent one.
-- uses: product_documents, product_catalog
SELECT d.product_pk, product_id, category_id, brand,
       d.category_code AS document_code, r.category_code AS relational_code
FROM product_documents d JOIN product_catalog r USING (product_id, category_id)
WHERE document_code IS DISTINCT FROM relational_code
