WITH {clicks}, {resolved}, {timeline}
SELECT customer_id, guid, event_id, event_ts, click_name, CAST(rank AS INTEGER) AS rank FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY event_ts DESC, event_id DESC) AS rank
    FROM timeline)
WHERE rank <= 10
