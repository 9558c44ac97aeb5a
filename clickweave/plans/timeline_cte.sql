timeline AS (
    SELECT customer_id, 9223372036854775807 - epoch_us(event_ts) // 1000 AS rev_ts,
        event_ts, event_id, guid, session_id, click_name
    FROM resolved WHERE reason IS NULL
)
