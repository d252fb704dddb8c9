-- From a client to a message, once per behaviour.
-- uses: sends, row_behaviors
SELECT client_id, message_id, 'DO_BEHAVIOR' AS edge_type, type, happened_first_time, happened_last_time
FROM sends JOIN row_behaviors USING (line_no)
