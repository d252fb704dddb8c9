-- Each card with the key of its product.
-- uses: product_documents, product_catalog
SELECT card.product_pk AS product_card_pk, product.product_pk, brand
FROM product_documents card JOIN product_catalog product USING (product_id, category_id)
