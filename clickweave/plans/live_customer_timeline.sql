WITH {events}, {refreshed},
arrived AS (SELECT DISTINCT topic_partition, msg_offset, msg_timestamp FROM event_messages),
first_records AS (
    SELECT * FROM events JOIN arrived USING (topic_partition, msg_offset)
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY msg_timestamp, topic_partition, msg_offset) = 1
)
SELECT m.customer_id, 9223372036854775807 - epoch_us(e.ts) // 1000 AS rev_ts, e.ts AS event_ts, e.event_id, e.guid, e.session_id
FROM first_records e
JOIN refreshed m ON e.guid = m.guid AND e.guid <> ''
JOIN customer_accounts a ON m.customer_id = a.customer_id
