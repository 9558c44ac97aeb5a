WITH {clicks}, {sessions},
s AS (SELECT guid, duration_s, f.country AS country, f.region AS region, f.city AS city FROM sessions),
g AS (
    SELECT grouping(country, region, city) AS gid, country, region, city, count(*) AS sessions,
        count(DISTINCT guid) AS users, avg(duration_s) AS mean_duration_s
    FROM s GROUP BY ROLLUP (country, region, city)
),
l AS (SELECT *, CASE gid WHEN 0 THEN 'city' WHEN 1 THEN 'region' WHEN 3 THEN 'country' ELSE 'all' END AS level FROM g)
SELECT level, country, region, city, sessions, users, mean_duration_s,
    CASE WHEN level <> 'all' AND stddev_pop(mean_duration_s) OVER (PARTITION BY level) <> 0
         THEN (mean_duration_s - avg(mean_duration_s) OVER (PARTITION BY level))
              / stddev_pop(mean_duration_s) OVER (PARTITION BY level) END AS z
FROM l
