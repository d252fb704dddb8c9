-- The ten products that each user's friends acted on most often.
-- uses: friend_events
SELECT user_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, product_pk))::INTEGER AS place,
       product_pk, brand, count(*) AS friend_interest
FROM friend_events
GROUP BY user_id, product_pk, brand
QUALIFY place <= 10
