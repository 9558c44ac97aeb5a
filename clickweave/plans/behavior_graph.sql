WITH {clicks},
c AS (SELECT * FROM clicks WHERE session_id IS NOT NULL),
e AS (
    SELECT 'session:' || session_id AS src, 'device:' || device_id AS dst, 'device' AS kind FROM c
    UNION ALL SELECT 'session:' || session_id, 'ip:' || ip, 'ip' FROM c WHERE ip <> ''
    UNION ALL SELECT 'session:' || session_id, 'click:' || click_name, 'click' FROM c WHERE click_name IS NOT NULL
    UNION ALL SELECT 'session:' || session_id, 'page:' || page_name, 'page' FROM c WHERE page_name IS NOT NULL
    UNION ALL SELECT 'session:' || session_id,
        'place:' || coalesce(country, '') || '|' || coalesce(region, '') || '|' || coalesce(city, ''), 'place' FROM c
    UNION ALL SELECT 'session:' || session_id,
        'browser:' || coalesce(browser_name, '') || ' ' || coalesce(browser_version, ''), 'browser' FROM c
        WHERE browser_name IS NOT NULL OR browser_version IS NOT NULL
    UNION ALL SELECT 'session:' || session_id,
        'os:' || coalesce(os_name, '') || ' ' || coalesce(os_version, ''), 'os' FROM c
        WHERE os_name IS NOT NULL OR os_version IS NOT NULL
    UNION ALL SELECT 'session:' || session_id, 'hour:' || strftime(event_ts AT TIME ZONE 'UTC', '%Y-%m-%d %H'), 'hour' FROM c
)
SELECT DISTINCT src, dst, kind FROM e
