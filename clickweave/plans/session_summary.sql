WITH {clicks}, {sessions}
SELECT session_id, start_ts, end_ts, duration_s, clicks, errors, converted, path, guid, ip,
    f.device_id AS device_id, f.country AS country, f.region AS region, f.city AS city
FROM sessions
