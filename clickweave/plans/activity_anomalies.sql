WITH {clicks}, {sessions}, {hourly},
grid AS (SELECT unnest(generate_series(min(period), max(period), INTERVAL 1 HOUR)) AS period FROM hourly),
filled AS (SELECT g.period, coalesce(h.sessions, 0) AS sessions FROM grid g LEFT JOIN hourly h USING (period)),
sc AS (
    SELECT period, sessions, count(*) OVER w AS n, avg(sessions) OVER w AS trailing_mean,
        stddev_pop(sessions) OVER w AS trailing_sd
    FROM filled WINDOW w AS (ORDER BY period ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
),
z AS (SELECT *, CASE WHEN trailing_sd <> 0 THEN (sessions - trailing_mean) / trailing_sd END AS score FROM sc WHERE n = 24)
SELECT period, sessions, trailing_mean, trailing_sd, score,
    CASE WHEN score > 0 THEN 'spike' ELSE 'lull' END AS kind
FROM z WHERE abs(score) >= 3
