-- The first raw row of every message.
-- uses: repaired_messages
SELECT *, count(*) OVER (PARTITION BY message_id) AS copies
FROM repaired_messages
QUALIFY line_no = min(line_no) OVER (PARTITION BY message_id)
