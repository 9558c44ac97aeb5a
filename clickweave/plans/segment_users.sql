WITH {clicks},
dc AS (
    SELECT guid, device_class, count(*) AS n FROM clicks
    WHERE guid <> '' AND device_class IS NOT NULL GROUP BY ALL
),
top AS (
    SELECT guid, device_class FROM dc
    QUALIFY row_number() OVER (PARTITION BY guid ORDER BY n DESC, device_class ASC) = 1
),
u AS (
    SELECT guid, count(DISTINCT session_id) AS sessions,
        coalesce(bool_or(click_name = 'apply_submit'), false) AS converted
    FROM clicks WHERE guid <> '' GROUP BY guid
)
SELECT CASE WHEN sessions >= 6 THEN 'heavy' WHEN sessions >= 2 THEN 'regular' ELSE 'light' END AS band,
    converted, t.device_class AS top_device_class, count(*) AS users
FROM u LEFT JOIN top t USING (guid) GROUP BY ALL
