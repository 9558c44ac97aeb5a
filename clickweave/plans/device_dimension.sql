SELECT DISTINCT
    sha256(
        coalesce(length(user_agent)::VARCHAR || ':' || user_agent, '~')
        || coalesce(length(device_class)::VARCHAR || ':' || device_class, '~')
        || coalesce(length(os_name)::VARCHAR || ':' || os_name, '~')
        || coalesce(length(os_version)::VARCHAR || ':' || os_version, '~')
        || coalesce(length(screen_resolution)::VARCHAR || ':' || screen_resolution, '~')
        || coalesce(length(viewport)::VARCHAR || ':' || viewport, '~')
    ) AS device_id,
    user_agent, device_class, os_name, os_version, screen_resolution, viewport
FROM click_log
