WITH {clicks}, {resolved},
visits AS (
    SELECT DISTINCT CASE WHEN reason IS NULL THEN 'customer ' || customer_id ELSE 'guid ' || guid END AS visitor,
        date_trunc('week', event_ts)::DATE AS week
    FROM resolved WHERE guid <> ''
),
first_weeks AS (SELECT visitor, min(week) AS cohort FROM visits GROUP BY visitor),
started AS (SELECT cohort, count(*) AS n FROM first_weeks GROUP BY cohort),
grid AS (
    SELECT cohort, n, unnest(generate_series(0, ((SELECT max(week) FROM visits) - cohort) // 7)) AS week_no FROM started
)
SELECT g.cohort, g.week_no::INTEGER AS week_no, count(v.visitor) AS visitors, count(v.visitor) / g.n AS share
FROM grid g
LEFT JOIN (SELECT * FROM first_weeks JOIN visits USING (visitor)) v
    ON v.cohort = g.cohort AND v.week = g.cohort + (7 * g.week_no)::INTEGER
GROUP BY g.cohort, g.week_no, g.n
