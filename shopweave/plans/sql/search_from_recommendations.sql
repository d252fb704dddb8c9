-- For each user, the ten products most like their friends' favourite.
-- uses: friend_interest_recommendations, term_postings
WITH favourites AS (
    SELECT user_id, product_pk AS source_pk FROM friend_interest_recommendations WHERE place = 1
),
scores AS (
    SELECT source_pk, other.product_pk, sum(other.tf) / max(other.doc_len) AS score
    FROM (SELECT DISTINCT source_pk FROM favourites)
    JOIN term_postings own ON own.product_pk = source_pk
    JOIN term_postings other ON other.term = own.term AND other.product_pk <> source_pk
    GROUP BY ALL
),
best AS (
    SELECT *, row_number() OVER (PARTITION BY source_pk ORDER BY score DESC, product_pk) AS place
    FROM scores QUALIFY place <= 10
)
SELECT user_id, place::INTEGER AS place, source_pk, product_pk, score FROM favourites JOIN best USING (source_pk)
