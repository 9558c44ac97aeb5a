WITH {clicks}, {sessions},
c AS (
    SELECT f.country AS country, f.region AS region, f.device_class AS device_class, count(*) AS sessions
    FROM sessions GROUP BY ALL
)
SELECT country, region, device_class, sessions,
    sessions / sum(sessions) OVER (PARTITION BY country, region) AS share,
    (sessions / sum(sessions) OVER (PARTITION BY country, region))
        / (sum(sessions) OVER (PARTITION BY device_class) / sum(sessions) OVER ()) AS lift
FROM c
