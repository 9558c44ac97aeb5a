WITH {clicks},
a AS (
    SELECT DISTINCT session_id, 'device' AS attribute, device_id AS value FROM clicks WHERE session_id IS NOT NULL
    UNION SELECT session_id, 'ip', ip FROM clicks WHERE session_id IS NOT NULL AND ip <> ''
    UNION SELECT session_id, 'guid', guid FROM clicks WHERE session_id IS NOT NULL AND guid <> ''
),
d AS (SELECT attribute, value FROM a GROUP BY ALL HAVING count(*) BETWEEN 2 AND 1000)
SELECT x.session_id AS session_a, y.session_id AS session_b, x.attribute, x.value
FROM a x
JOIN d ON d.attribute = x.attribute AND d.value = x.value
JOIN a y ON x.attribute = y.attribute AND x.value = y.value AND x.session_id < y.session_id
