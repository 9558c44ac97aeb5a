WITH {clicks}, {sessions},
s AS (SELECT session_id, start_ts, ip, f.device_id AS device_id, guid, VALID_IP(ip) AS valid FROM sessions WHERE session_id IS NOT NULL),
of_ip AS (
    SELECT a.session_id, count(b.session_id) AS ip_sessions, count(DISTINCT b.device_id) AS ip_devices
    FROM s a LEFT JOIN s b ON a.ip = b.ip AND b.start_ts < a.start_ts WHERE a.valid GROUP BY a.session_id
),
fraud AS (
    SELECT s.session_id, count(*) FILTER (WHERE i.reported_at < s.start_ts) AS ip_incidents,
        coalesce(bool_or(i.reported_at >= s.start_ts), false) AS fraud_later
    FROM s LEFT JOIN fraud_incidents i ON trim(i.ip) = s.ip WHERE s.valid GROUP BY s.session_id
),
of_device AS (
    SELECT a.session_id, count(DISTINCT b.guid) AS device_guids
    FROM s a LEFT JOIN s b ON a.device_id = b.device_id AND b.start_ts < a.start_ts GROUP BY a.session_id
)
SELECT session_id, start_ts, ip_sessions, ip_devices, ip_incidents, device_guids, fraud_later
FROM s JOIN of_device USING (session_id) LEFT JOIN of_ip USING (session_id) LEFT JOIN fraud USING (session_id)
