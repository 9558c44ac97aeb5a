SELECT event_id, partition_date, load_ts, guid, event_ts, event_type, session_id, user_id, click_name, page_name,
    page_url, locale, user_agent, device_class, os_name, os_version, browser_name, browser_version,
    screen_resolution, viewport,
    CASE WHEN regexp_full_match(coalesce(ip, ''), '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
              AND list_max(list_transform(string_split(ip, '.'), lambda p: CAST(p AS INTEGER))) <= 255
         THEN regexp_replace(ip, '[0-9]+$', 'X') END AS ip_masked,
    continent, country, region, city, tz, postal_code, app_id, data_source, consent
FROM click_log
