-- The first raw row of each product, brand and category, numbered in source order.
SELECT row_number() OVER (ORDER BY line_no) AS product_pk, product_id, brand, category_id, category_code
FROM raw_events
WHERE line_no IN (SELECT min(line_no) FROM raw_events GROUP BY product_id, category_id, brand)
