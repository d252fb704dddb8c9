-- Response rates per channel, with and without each subject-line feature.
-- uses: campaign_sends, split_campaign_tables
WITH features AS (
    UNPIVOT (SELECT campaign_pk, COLUMNS('^subject_with_') FROM split_campaign_tables)
    ON COLUMNS('^subject_with_') INTO NAME flag VALUE present
)
SELECT channel, replace(flag, 'subject_with_', '') AS feature, present, count(*) AS sends,
       100 * count(*) FILTER (is_opened) / count(*) AS open_rate,
       100 * count(*) FILTER (is_clicked) / count(*) AS click_rate,
       100 * count(*) FILTER (is_purchased) / count(*) AS purchase_rate
FROM campaign_sends JOIN features USING (campaign_pk)
GROUP BY ALL
