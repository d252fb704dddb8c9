-- For each product, the ten others that share the most buyers with it.
-- uses: shop_events
WITH bought AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS buyers
    FROM (SELECT DISTINCT product_id, user_id FROM shop_events WHERE event_type = 'purchase')
)
SELECT one.product_id,
       (row_number() OVER (PARTITION BY one.product_id ORDER BY count(*) DESC, other.product_id))::INT
           AS place,
       other.product_id AS related_product_id, count(*) AS shared_buyers,
       one.buyers, other.buyers AS related_buyers
FROM bought one JOIN bought other ON one.user_id = other.user_id AND one.product_id <> other.product_id
GROUP BY one.product_id, other.product_id, one.buyers, other.buyers
QUALIFY place <= 10
