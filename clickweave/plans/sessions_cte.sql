sessions AS (
    SELECT
        session_id,
        min(event_ts) AS start_ts,
        max(event_ts) AS end_ts,
        (epoch_us(max(event_ts)) - epoch_us(min(event_ts))) / 1000000.0 AS duration_s,
        count(*) AS clicks,
        count(*) FILTER (WHERE event_type = 'ERROR') AS errors,
        coalesce(bool_or(click_name = 'apply_submit'), false) AS converted,
        list(click_name ORDER BY event_ts, event_id) AS path,
        arg_min(guid, (event_ts, event_id)) FILTER (WHERE guid <> '') AS guid,
        arg_min(ip, (event_ts, event_id)) FILTER (WHERE ip <> '') AS ip,
        arg_min({
            'device_id': device_id, 'country': country, 'region': region, 'city': city,
            'browser_name': browser_name, 'browser_version': browser_version,
            'os_name': os_name, 'os_version': os_version, 'device_class': device_class
        }, (event_ts, event_id)) AS f
    FROM clicks
    GROUP BY session_id
)
