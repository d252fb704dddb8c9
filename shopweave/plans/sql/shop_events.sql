-- The first raw row of each user, card and time, with the card's key as product_pk.
-- uses: product_documents
SELECT e.*, p.product_pk
FROM raw_events e
JOIN product_documents p
  ON p.product_id = e.product_id AND p.category_id = e.category_id AND p.brand IS NOT DISTINCT FROM e.brand
QUALIFY line_no = min(line_no) OVER (PARTITION BY product_pk, user_id, event_time)
