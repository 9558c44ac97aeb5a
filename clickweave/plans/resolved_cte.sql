resolved AS (
    SELECT c.event_id, c.guid, c.event_ts, c.session_id, c.click_name, m.customer_id,
        CASE WHEN c.guid IS NULL OR c.guid = '' THEN 'null_guid'
             WHEN m.guid IS NULL THEN 'unmapped'
             WHEN a.customer_id IS NULL THEN 'invalid' END AS reason
    FROM clicks c
    LEFT JOIN guid_customers m ON c.guid = m.guid AND c.guid <> ''
    LEFT JOIN customer_accounts a ON m.customer_id = a.customer_id
)
