-- The clients whose first purchase came within 30 days of a campaign's first send to them.
-- uses: campaign_sends, first_purchases
WITH contacts AS (
    SELECT campaign_id, campaign_type, client_id, min(sent_at)::DATE AS contact_day
    FROM campaign_sends GROUP BY ALL
)
SELECT campaign_id, campaign_type, count(*) AS recipients,
       count(*) FILTER ((first_purchase_date < contact_day) IS NOT TRUE) AS prospects,
       count(*) FILTER (first_purchase_date BETWEEN contact_day AND contact_day + 30) AS won,
       if(prospects = 0, 0, 100 * won / prospects) AS win_rate
FROM contacts LEFT JOIN first_purchases USING (client_id)
GROUP BY campaign_id, campaign_type
