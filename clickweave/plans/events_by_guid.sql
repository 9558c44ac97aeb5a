WITH {clicks}, {resolved}, {timeline}
SELECT t.guid, t.customer_id, t.event_id, t.event_ts, t.click_name
FROM timeline t JOIN guid_customers m ON t.guid = m.guid AND t.customer_id = m.customer_id
