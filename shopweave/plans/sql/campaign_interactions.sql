-- The distinct credited behaviours of the sends.
-- uses: credited_behaviors, sends
SELECT DISTINCT * EXCLUDE (line_no) FROM credited_behaviors SEMI JOIN sends USING (line_no)
