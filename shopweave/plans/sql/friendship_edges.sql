-- Each friendship in both directions.
SELECT user_id, friend_id, 'FRIENDSHIP' AS edge_type, user_id <= friend_id AS stored
FROM (SELECT friend1, friend2 FROM raw_friends UNION SELECT friend2, friend1 FROM raw_friends)
    links(user_id, friend_id)
