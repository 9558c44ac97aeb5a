WITH {events}
SELECT e.topic_partition, e.msg_offset, e.event_id, e.guid, m.customer_id,
    CASE WHEN e.guid IS NULL OR e.guid = '' THEN 'null_guid'
         WHEN m.guid IS NULL THEN 'unmapped'
         WHEN a.customer_id IS NULL THEN 'invalid' END AS reason
FROM events e
LEFT JOIN guid_customers m ON e.guid = m.guid AND e.guid <> ''
LEFT JOIN customer_accounts a ON m.customer_id = a.customer_id
