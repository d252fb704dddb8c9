-- The groups of raw rows that share a key.
-- uses: repaired_messages
SELECT rule, list_min(lines) AS first_line_no, list_max(lines) AS last_line_no, len(lines) AS copies
FROM (
    SELECT 'message' AS rule, list(line_no) AS lines FROM repaired_messages GROUP BY message_id
    UNION ALL SELECT 'event', list(line_no) FROM raw_events
              GROUP BY product_id, category_id, brand, user_id, event_time
    UNION ALL SELECT 'event_nulls_distinct', list(line_no) FROM raw_events WHERE brand IS NOT NULL
              GROUP BY product_id, category_id, brand, user_id, event_time
    UNION ALL SELECT 'client', list(line_no) FROM raw_first_purchases GROUP BY client_id
    UNION ALL SELECT 'friendship', list(line_no) FROM raw_friends GROUP BY list_sort([friend1, friend2])
    UNION ALL SELECT 'campaign', list(line_no) FROM raw_campaigns GROUP BY id, campaign_type
    UNION ALL SELECT 'campaign_id', list(line_no) FROM raw_campaigns GROUP BY id
)
WHERE len(lines) > 1
