WITH {clicks}, {resolved}
SELECT CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day, reason, count(*) AS events,
    count(DISTINCT CASE WHEN guid <> '' THEN guid END) AS guids
FROM resolved WHERE reason IS NOT NULL
GROUP BY ALL
