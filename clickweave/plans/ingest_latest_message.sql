WITH r AS (SELECT DISTINCT topic_partition, msg_offset, msg_key, msg_value FROM event_messages)
SELECT msg_key AS row_key, arg_max(msg_value, msg_offset) AS data, max(msg_offset) AS seq
FROM r WHERE msg_key IS NOT NULL GROUP BY msg_key
