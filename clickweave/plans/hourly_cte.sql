hourly AS (
    SELECT date_trunc('hour', start_ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS period, count(*) AS sessions
    FROM sessions GROUP BY 1
)
