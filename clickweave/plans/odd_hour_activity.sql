WITH {clicks},
zones AS (SELECT name FROM pg_timezone_names()),
local AS (
    SELECT c.device_id, hour(timezone(coalesce(z.name, 'UTC'), c.event_ts)) AS h
    FROM clicks c LEFT JOIN zones z ON z.name = c.tz
)
SELECT device_id, count(*) AS clicks, count(*) FILTER (WHERE h BETWEEN 0 AND 5) AS night_clicks,
    (count(*) FILTER (WHERE h BETWEEN 0 AND 5)) / count(*) AS night_share
FROM local GROUP BY device_id
