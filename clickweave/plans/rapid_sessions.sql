WITH {clicks}, {sessions},
s AS (SELECT session_id, f.device_id AS device_id, guid, start_ts, end_ts FROM sessions),
p AS (
    SELECT *, lag(session_id) OVER w AS prev_session_id, lag(guid) OVER w AS prev_guid,
        lag(end_ts) OVER w AS prev_end
    FROM s WINDOW w AS (PARTITION BY device_id ORDER BY start_ts, session_id NULLS FIRST)
)
SELECT session_id, device_id, guid, prev_session_id, prev_guid,
    (epoch_us(start_ts) - epoch_us(prev_end)) / 1000000.0 AS gap_s
FROM p
WHERE prev_session_id IS NOT NULL AND guid IS NOT NULL AND prev_guid IS NOT NULL AND guid <> prev_guid
  AND epoch_us(start_ts) - epoch_us(prev_end) BETWEEN 0 AND 43200000000
