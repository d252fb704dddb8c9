-- All raw message rows, with misgrouped ids regrouped as UUIDs.
SELECT * REPLACE (
    regexp_replace(message_id, '(\w{8})(\w{4})(\w{4})(\w{3})-(\w)(\w{12})', '\1-\2-\3-\4\5-\6', 'g')
        AS message_id
)
FROM raw_messages
