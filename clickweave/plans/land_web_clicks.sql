WITH event_messages AS (SELECT * FROM web_messages),
{events},
landed AS (
    SELECT e.*, m.msg_timestamp AS load_ts, m.msg_value AS v
    FROM events e
    JOIN (SELECT DISTINCT topic_partition, msg_offset, msg_timestamp, msg_value FROM web_messages) m
        USING (topic_partition, msg_offset)
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY load_ts, topic_partition, msg_offset) = 1
)
SELECT event_id, CAST(load_ts AT TIME ZONE 'UTC' AS DATE) AS partition_date, load_ts, guid, ts AS event_ts,
    event_type, session_id, user_id,
    json_extract_string(v, '$.data.eventData.event.clickName') AS click_name, page_name,
    json_extract_string(v, '$.data.eventData.pageInfo.url') AS page_url, locale, user_agent, device_class,
    os_name, os_version,
    json_extract_string(v, '$.data.eventData.device.agentName') AS browser_name,
    json_extract_string(v, '$.data.eventData.device.agentVersion') AS browser_version, screen_resolution,
    json_extract_string(v, '$.data.eventData.device.viewport') AS viewport, ip, continent, country,
    json_extract_string(v, '$.data.eventData.geoLocation.region') AS region, city, tz,
    json_extract_string(v, '$.data.eventData.geoLocation.postalCode') AS postal_code, app_id, data_source, consent
FROM landed
