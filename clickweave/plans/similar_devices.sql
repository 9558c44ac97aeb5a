WITH dev AS (
    SELECT DISTINCT
        sha256(
            coalesce(length(user_agent)::VARCHAR || ':' || user_agent, '~')
            || coalesce(length(device_class)::VARCHAR || ':' || device_class, '~')
            || coalesce(length(os_name)::VARCHAR || ':' || os_name, '~')
            || coalesce(length(os_version)::VARCHAR || ':' || os_version, '~')
            || coalesce(length(screen_resolution)::VARCHAR || ':' || screen_resolution, '~')
            || coalesce(length(viewport)::VARCHAR || ':' || viewport, '~')
        ) AS device_id,
        user_agent, device_class, os_name, os_version, screen_resolution
    FROM click_log
),
pairs AS (
    SELECT a.device_id AS device_a, b.device_id AS device_b,
        CAST(coalesce(a.user_agent = b.user_agent, false) AS INTEGER)
        + CAST(coalesce(a.device_class = b.device_class, false) AS INTEGER)
        + CAST(coalesce(a.os_name = b.os_name, false) AS INTEGER)
        + CAST(coalesce(a.os_version = b.os_version, false) AS INTEGER)
        + CAST(coalesce(a.screen_resolution = b.screen_resolution, false) AS INTEGER) AS shared
    FROM dev a JOIN dev b ON a.device_id < b.device_id
)
SELECT device_a, device_b, CAST(shared AS INTEGER) AS shared FROM pairs WHERE shared >= 4
