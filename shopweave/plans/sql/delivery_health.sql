-- Each kind of delivery trouble per week, channel and provider.
-- uses: sends
SELECT date_trunc('week', sent_at)::DATE AS week_start, channel, email_provider,
       count(*) AS sends, count(DISTINCT client_id) AS recipients,
       count(*) FILTER (is_hard_bounced) AS hard_bounced,
       count(*) FILTER (is_soft_bounced) AS soft_bounced,
       count(*) FILTER (is_blocked) AS blocked,
       count(*) FILTER (is_complained) AS complained,
       count(*) FILTER (is_unsubscribed) AS unsubscribed,
       100 * count(*) FILTER (is_hard_bounced OR is_soft_bounced OR is_blocked OR is_complained
                              OR is_unsubscribed) / count(*) AS trouble_rate
FROM sends
GROUP BY ALL
