-- The raw rows with several behaviours.
-- uses: row_behaviors
SELECT line_no, message_id, count(*)::INTEGER AS behavior_count,
       string_agg(type, ',' ORDER BY type) AS behaviors
FROM raw_messages JOIN row_behaviors USING (line_no)
GROUP BY line_no, message_id
HAVING count(*) > 1
