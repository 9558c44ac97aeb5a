WITH {clicks}, {resolved}
SELECT event_id, guid, customer_id, reason FROM resolved
