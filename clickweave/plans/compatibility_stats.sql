WITH {clicks}, {sessions},
s AS (
    SELECT clicks, errors, duration_s, f.browser_name AS browser_name, f.browser_version AS browser_version,
        f.os_name AS os_name, f.os_version AS os_version
    FROM sessions
)
SELECT CASE grouping(browser_name, browser_version, os_name, os_version)
           WHEN 3 THEN 'browser' WHEN 12 THEN 'os' ELSE 'both' END AS grouping,
    browser_name, browser_version, os_name, os_version, count(*) AS sessions,
    avg(CASE WHEN clicks = 1 THEN 1.0 ELSE 0.0 END::DOUBLE) AS bounce_rate,
    sum(errors) / sum(clicks) AS error_rate, avg(duration_s) AS mean_duration_s
FROM s
GROUP BY GROUPING SETS ((browser_name, browser_version), (os_name, os_version),
                        (browser_name, browser_version, os_name, os_version))
