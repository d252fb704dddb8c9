-- The smallest user reachable from each user, by passing labels on until none improves.
-- uses: friendship_edges
WITH RECURSIVE labels(user_id, component_id) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, user_id FROM friendship_edges
    UNION ALL (
        SELECT friend_id, min(changed.component_id)
        FROM labels changed
        JOIN friendship_edges USING (user_id)
        JOIN recurring.labels known ON known.user_id = friend_id
        WHERE changed.component_id < known.component_id
        GROUP BY friend_id
    )
)
SELECT user_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM labels
