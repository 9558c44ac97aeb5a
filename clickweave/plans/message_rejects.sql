WITH r AS (
    SELECT DISTINCT topic_partition, msg_offset, msg_key, msg_value FROM event_messages
)
SELECT topic_partition, msg_offset, msg_key, msg_value,
    CASE WHEN msg_key IS NULL THEN 'null_key' ELSE 'bad_json' END AS reason
FROM r
WHERE msg_key IS NULL
   OR NOT coalesce(CASE WHEN json_valid(msg_value) THEN json_type(msg_value) = 'OBJECT' ELSE false END, false)
