-- Each card with its product's most frequent code and the terms of that code.
-- uses: product_cards
SELECT product_card_pk, product_id, brand, category_code,
       regexp_extract_all(lower(category_code), '[\p{L}\p{Nd}]+') AS terms
FROM product_cards JOIN product_catalog USING (product_pk)
