-- The buying shares of each campaign's messaged and held-out users, and their difference.
WITH outcomes AS (
    SELECT campaign_id, held_out, EXISTS (
        SELECT 1 FROM trial_orders o
        WHERE o.user_id = a.user_id
          AND ordered_at BETWEEN assigned_at AND assigned_at + INTERVAL 30 DAY
    ) AS bought
    FROM trial_audiences a
    WHERE line_no IN (SELECT min(line_no) FROM trial_audiences GROUP BY campaign_id, user_id)
),
shares AS (
    SELECT campaign_id,
           count(*) FILTER (NOT held_out) AS messaged_users,
           count(*) FILTER (held_out) AS held_out_users,
           count(*) FILTER (bought AND NOT held_out) AS messaged_buyers,
           count(*) FILTER (bought AND held_out) AS held_out_buyers,
           avg(bought::INT) FILTER (NOT held_out) AS p, avg(bought::INT) FILTER (held_out) AS q
    FROM outcomes GROUP BY campaign_id
)
SELECT * EXCLUDE (p, q), 100 * (p - q) AS lift,
       196 * sqrt(p * (1 - p) / messaged_users + q * (1 - q) / held_out_users) AS margin,
       messaged_users * (p - q) AS extra_buyers
FROM shares
