WITH {clicks}, {resolved}, {refreshed}
SELECT r.event_id, r.guid, r.reason AS old_reason, m.customer_id,
    CASE WHEN m.guid IS NULL THEN 'unmapped' WHEN a.customer_id IS NULL THEN 'invalid' END AS reason
FROM resolved r
LEFT JOIN refreshed m ON r.guid = m.guid
LEFT JOIN customer_accounts a ON m.customer_id = a.customer_id
WHERE r.reason IN ('unmapped', 'invalid')
