-- The rows before and after each cleaning stage.
-- uses: sends, filter_campaigns, shop_events, first_purchases, canonical_friends
SELECT stage, rows_in, rows_in - rows_out AS rows_dropped, rows_out
FROM (
    SELECT 'messages', count(*), (SELECT count(*) FROM sends) FROM raw_messages
    UNION ALL SELECT 'campaigns', count(*), (SELECT count(*) FROM filter_campaigns) FROM raw_campaigns
    UNION ALL SELECT 'events', count(*), (SELECT count(*) FROM shop_events) FROM raw_events
    UNION ALL SELECT 'first_purchases', count(*), (SELECT count(*) FROM first_purchases) FROM raw_first_purchases
    UNION ALL SELECT 'friends', count(*), (SELECT count(*) FROM canonical_friends) FROM raw_friends
) counted(stage, rows_in, rows_out)
