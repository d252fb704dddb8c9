-- The usable campaigns, keyed by their place among all raw ones.
SELECT * EXCLUDE (is_test)
FROM (
    SELECT row_number() OVER (ORDER BY line_no) - 1 AS campaign_pk, id, campaign_type, channel, topic,
           started_at, finished_at, total_count, coalesce(warmup_mode, false) AS warmup_mode,
           hour_limit, coalesce(ab_test, false) AS ab_test, COLUMNS('^subject_'), position, is_test
    FROM raw_campaigns
)
WHERE is_test IS NOT TRUE
  AND CASE campaign_type
          WHEN 'bulk' THEN started_at IS NOT NULL AND (NOT warmup_mode OR hour_limit IS NOT NULL)
          WHEN 'trigger' THEN position IS NOT NULL
          ELSE true
      END
