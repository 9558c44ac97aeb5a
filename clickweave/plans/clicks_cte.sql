clicks AS (
    SELECT *,
        sha256(
            coalesce(length(user_agent)::VARCHAR || ':' || user_agent, '~')
            || coalesce(length(device_class)::VARCHAR || ':' || device_class, '~')
            || coalesce(length(os_name)::VARCHAR || ':' || os_name, '~')
            || coalesce(length(os_version)::VARCHAR || ':' || os_version, '~')
            || coalesce(length(screen_resolution)::VARCHAR || ':' || screen_resolution, '~')
            || coalesce(length(viewport)::VARCHAR || ':' || viewport, '~')
        ) AS device_id
    FROM click_log
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY load_ts,
        event_ts NULLS FIRST, session_id NULLS FIRST, guid NULLS FIRST, click_name NULLS FIRST, event_type NULLS FIRST,
        ip NULLS FIRST, user_agent NULLS FIRST, device_class NULLS FIRST, os_name NULLS FIRST, os_version NULLS FIRST,
        screen_resolution NULLS FIRST, viewport NULLS FIRST, country NULLS FIRST, region NULLS FIRST, city NULLS FIRST,
        partition_date NULLS FIRST, user_id NULLS FIRST, page_name NULLS FIRST, page_url NULLS FIRST, locale NULLS FIRST,
        browser_name NULLS FIRST, browser_version NULLS FIRST, continent NULLS FIRST, tz NULLS FIRST,
        postal_code NULLS FIRST, app_id NULLS FIRST, data_source NULLS FIRST, consent NULLS FIRST) = 1
)
