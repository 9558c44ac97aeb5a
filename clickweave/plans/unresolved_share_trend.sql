WITH {clicks},
dated AS (SELECT guid, CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day FROM clicks),
updates AS (SELECT guid, customer_id, updated_at, CAST(updated_at AT TIME ZONE 'UTC' AS DATE) AS day FROM guid_customer_updates),
days AS (SELECT day FROM dated UNION SELECT day FROM updates),
versions AS (
    SELECT guid, customer_id, updated_at, 0 AS source, DATE '0001-01-01' AS day FROM guid_customers
    UNION ALL SELECT guid, customer_id, updated_at, 1, day FROM updates
),
maps AS (  -- the whole map before and after the refresh of every day
    SELECT d.day, s.side, v.guid, v.customer_id
    FROM days d, (VALUES ('before'), ('after')) s(side), versions v
    WHERE v.day < d.day OR (v.day = d.day AND s.side = 'after')
    QUALIFY row_number() OVER (PARTITION BY d.day, s.side, v.guid ORDER BY v.updated_at DESC, v.source DESC, v.customer_id DESC) = 1
),
states AS (
    SELECT d.day, s.side, c.day AS click_day,
        CASE WHEN c.guid IS NULL OR c.guid = '' THEN 'null_guid'
             WHEN m.guid IS NULL THEN 'unmapped'
             WHEN a.customer_id IS NULL THEN 'invalid' END AS reason
    FROM days d JOIN (VALUES ('before'), ('after')) s(side) ON true
    JOIN dated c ON c.day <= d.day
    LEFT JOIN maps m ON m.day = d.day AND m.side = s.side AND m.guid = c.guid
    LEFT JOIN customer_accounts a ON a.customer_id = m.customer_id
),
counts AS (
    SELECT day, reason, count(*) FILTER (side = 'before' AND click_day = day) AS events,
        count(*) FILTER (side = 'before') AS backlog_before, count(*) FILTER (side = 'after') AS backlog_after
    FROM states GROUP BY ALL
)
SELECT d.day, r.reason, coalesce(events, 0) AS events,
    coalesce(events, 0) / nullif((SELECT count(*) FROM dated c WHERE c.day = d.day), 0) AS share,
    (SELECT count(DISTINCT guid) FROM updates u WHERE u.day = d.day) AS refreshed_guids,
    coalesce(backlog_before, 0) AS backlog_before, coalesce(backlog_after, 0) AS backlog_after
FROM days d JOIN (VALUES ('null_guid'), ('unmapped'), ('invalid')) r(reason) ON true
LEFT JOIN counts k ON k.day = d.day AND k.reason = r.reason
