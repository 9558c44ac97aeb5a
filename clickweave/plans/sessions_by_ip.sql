WITH {clicks}, {sessions},
pairs AS (SELECT DISTINCT ip, session_id FROM clicks WHERE VALID_IP(ip))
SELECT p.ip, s.session_id, s.start_ts, s.end_ts, s.f.device_id AS device_id, s.path, s.errors
FROM pairs p JOIN sessions s ON p.session_id = s.session_id
