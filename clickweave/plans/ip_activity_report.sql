WITH {clicks}
SELECT ip, CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS clicks,
    count(DISTINCT session_id) AS sessions, count(DISTINCT CASE WHEN guid <> '' THEN guid END) AS guids,
    count(*) FILTER (WHERE event_type = 'ERROR') AS errors
FROM clicks WHERE VALID_IP(ip) GROUP BY ALL
