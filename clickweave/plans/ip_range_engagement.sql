WITH {clicks}, {sessions},
s AS (
    SELECT *, string_split(ip, '.')[1]::BIGINT * 16777216 + string_split(ip, '.')[2]::BIGINT * 65536
        + string_split(ip, '.')[3]::BIGINT * 256 + string_split(ip, '.')[4]::BIGINT AS n
    FROM sessions WHERE VALID_IP(ip)
)
SELECT r.range_id, r.owner, count(s.n) AS sessions, count(DISTINCT s.guid) AS users,
    CAST(coalesce(sum(s.clicks), 0) AS BIGINT) AS clicks, avg(s.duration_s) AS mean_duration_s
FROM ip_ranges r LEFT JOIN s ON s.n BETWEEN r.ip_lo AND r.ip_hi
GROUP BY r.range_id, r.owner
