-- The behaviours of every send.
-- uses: sends, row_behaviors
SELECT message_id, type, happened_first_time, happened_last_time
FROM sends JOIN row_behaviors USING (line_no)
