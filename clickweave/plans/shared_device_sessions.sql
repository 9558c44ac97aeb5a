WITH {clicks}
SELECT device_id, count(DISTINCT CASE WHEN guid <> '' THEN guid END) AS guids,
    count(DISTINCT session_id) AS sessions, min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM clicks GROUP BY device_id
HAVING count(DISTINCT CASE WHEN guid <> '' THEN guid END) >= 2
