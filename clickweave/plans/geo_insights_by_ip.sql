WITH {clicks}, {sessions},
latest AS (
    SELECT ip, arg_max({'country': country, 'region': region, 'city': city}, (event_ts, event_id)) AS p
    FROM clicks WHERE VALID_IP(ip) GROUP BY ip
),
durations AS (
    SELECT f.country AS country, f.region AS region, f.city AS city, avg(duration_s) AS mean_duration_s
    FROM sessions GROUP BY ALL
),
pages AS (
    SELECT country, region, city, page_name, count(*) AS page_clicks
    FROM clicks WHERE page_name IS NOT NULL GROUP BY ALL
),
top AS (
    SELECT *, row_number() OVER (PARTITION BY country, region, city ORDER BY page_clicks DESC, page_name ASC) AS page_rank
    FROM pages QUALIFY page_rank <= 3
)
SELECT l.ip, l.p.country AS country, l.p.region AS region, l.p.city AS city, d.mean_duration_s,
    CAST(t.page_rank AS INTEGER) AS page_rank, t.page_name, t.page_clicks
FROM latest l
LEFT JOIN durations d ON d.country IS NOT DISTINCT FROM l.p.country
    AND d.region IS NOT DISTINCT FROM l.p.region AND d.city IS NOT DISTINCT FROM l.p.city
JOIN top t ON t.country IS NOT DISTINCT FROM l.p.country
    AND t.region IS NOT DISTINCT FROM l.p.region AND t.city IS NOT DISTINCT FROM l.p.city
