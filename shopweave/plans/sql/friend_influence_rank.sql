-- PageRank after 20 iterations.
-- uses: friendship_edges
WITH RECURSIVE links AS (SELECT user_id, friend_id FROM friendship_edges WHERE user_id <> friend_id),
ranks AS (
    SELECT 0 AS iteration, count(*) OVER () AS n, user_id, count(*) AS friend_count, 1 / count(*) OVER () AS score
    FROM links GROUP BY user_id
    UNION ALL
    SELECT iteration + 1, n, friend_id, count(*), 0.15 / n + 0.85 * sum(score / friend_count)
    FROM ranks JOIN links USING (user_id)
    WHERE iteration < 20
    GROUP BY iteration, n, friend_id
)
SELECT user_id, friend_count, score FROM ranks WHERE iteration = 20
