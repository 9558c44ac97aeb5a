WITH {clicks}, {sessions},
s AS (
    SELECT start_ts AT TIME ZONE 'UTC' AS start_utc, clicks, errors,
        coalesce(f.browser_name, '') || ' ' || coalesce(f.browser_version, '') AS browser
    FROM sessions
),
w AS (
    SELECT date_trunc('week', start_utc) AS week_utc, browser,
        count(*) AS sessions, sum(errors) / sum(clicks) AS error_rate
    FROM s GROUP BY ALL
),
x AS (SELECT *, sessions / sum(sessions) OVER (PARTITION BY week_utc) AS share FROM w)
SELECT a.week_utc AT TIME ZONE 'UTC' AS week, a.browser, a.sessions, a.share, a.error_rate,
    a.share - b.share AS share_change
FROM x a LEFT JOIN x b ON a.browser = b.browser AND b.week_utc = a.week_utc - INTERVAL 7 DAYS
