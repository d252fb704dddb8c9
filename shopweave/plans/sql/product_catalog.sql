-- Each product id and category with its most frequent code.
WITH codes AS (
    SELECT product_id, category_id, category_code, count(category_code) AS mentions
    FROM raw_events GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY product_id, category_id) AS product_pk, product_id, category_id,
       first(category_code ORDER BY mentions DESC, category_code) AS category_code
FROM codes
GROUP BY product_id, category_id
