-- The detail tables as loops on their campaigns.
-- uses: split_campaign_tables
SELECT campaign_pk AS start_pk, campaign_pk AS end_pk,
       'HAS_' || upper(regexp_extract(table_name, '_(.+)s$', 1)) || '_DETAILS' AS edge_type,
       * EXCLUDE (table_name, campaign_pk, id, campaign_type, channel, topic)
FROM split_campaign_tables
WHERE table_name <> 'campaigns'
