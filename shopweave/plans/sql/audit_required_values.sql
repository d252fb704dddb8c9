-- The rows and nulls of each required column that cleaning can leave empty.
-- uses: split_campaign_tables, message_behaviors, shop_events, product_documents
WITH filled AS (
    SELECT 'campaigns' AS dataset, count(*) AS checked_rows, count(channel) AS channel
    FROM split_campaign_tables WHERE table_name = 'campaigns'
    UNION ALL BY NAME
    SELECT 'campaign_bulks' AS dataset, count(*) AS checked_rows,
           count(COLUMNS('started_at|total_count|warmup_mode|ab_test'))
    FROM split_campaign_tables WHERE table_name = 'campaign_bulks'
    UNION ALL BY NAME
    SELECT 'campaign_subjects' AS dataset, count(*) AS checked_rows, count(COLUMNS('^subject_'))
    FROM split_campaign_tables WHERE table_name = 'campaign_subjects'
    UNION ALL BY NAME
    SELECT 'campaign_triggers' AS dataset, count(*) AS checked_rows, count(position) AS position
    FROM split_campaign_tables WHERE table_name = 'campaign_triggers'
    UNION ALL BY NAME
    SELECT 'message_behaviors' AS dataset, count(*) AS checked_rows,
           count(happened_first_time) AS happened_first_time
    FROM message_behaviors
    UNION ALL BY NAME
    SELECT 'events' AS dataset, count(*) AS checked_rows, count(COLUMNS('user_session|price'))
    FROM shop_events
    UNION ALL BY NAME
    SELECT 'product_nodes' AS dataset, count(*) AS checked_rows, count(brand) AS brand
    FROM product_documents
)
SELECT dataset, column_name, checked_rows, checked_rows - filled_rows AS null_rows
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (dataset, checked_rows)) INTO NAME column_name VALUE filled_rows)
