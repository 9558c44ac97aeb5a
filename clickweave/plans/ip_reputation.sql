WITH {clicks}, {sessions},
s AS (SELECT ip, count(*) AS sessions FROM sessions WHERE VALID_IP(ip) GROUP BY ip),
d AS (SELECT ip, count(DISTINCT device_id) AS devices FROM clicks WHERE VALID_IP(ip) GROUP BY ip),
f AS (SELECT trim(ip) AS ip, count(*) AS incidents FROM fraud_incidents WHERE ip IS NOT NULL GROUP BY 1),
j AS (
    SELECT s.ip, s.sessions, coalesce(d.devices, 0) AS devices, coalesce(f.incidents, 0) AS incidents
    FROM s LEFT JOIN d USING (ip) LEFT JOIN f USING (ip)
)
SELECT ip, sessions, devices, incidents,
    0.4::DOUBLE * (least(sessions, 100)::DOUBLE / 100.0::DOUBLE)
    + 0.3::DOUBLE * (least(devices, 10)::DOUBLE / 10.0::DOUBLE)
    + 0.3::DOUBLE * (least(incidents, 5)::DOUBLE / 5.0::DOUBLE) AS score
FROM j
