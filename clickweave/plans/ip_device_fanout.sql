WITH {clicks}
SELECT ip, count(DISTINCT device_id) AS devices, count(DISTINCT session_id) AS sessions,
    min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM clicks WHERE VALID_IP(ip) GROUP BY ip HAVING count(DISTINCT device_id) >= 3
