-- The ten cards that each user's stored friends bought most often.
-- uses: friend_events
SELECT user_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, product_pk))::INTEGER AS place,
       product_pk AS product_card_pk, brand, count(*) AS popularity_score
FROM friend_events
WHERE stored AND event_type = 'purchase'
GROUP BY user_id, product_pk, brand
QUALIFY place <= 10
