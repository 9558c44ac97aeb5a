r AS (SELECT DISTINCT topic_partition, msg_offset, msg_key, msg_value FROM event_messages),
o AS (
    SELECT *, coalesce(CASE WHEN json_valid(msg_value) THEN json_type(msg_value) = 'OBJECT' END, false) AS ok
    FROM r
),
p AS (
    SELECT topic_partition, msg_offset, msg_key, msg_value AS v,
        json_extract_string(msg_value, '$.time') AS t
    FROM o WHERE ok
),
e AS (
    SELECT *,
        CASE WHEN regexp_full_match(t, '[0-9]{1,18}Z')
                 THEN make_timestamp(TRY_CAST(rtrim(t, 'Z') AS BIGINT) * 1000) AT TIME ZONE 'UTC'
             WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)')
                 THEN TRY_CAST(t AS TIMESTAMPTZ) END AS ts
    FROM p
),
events AS (
    SELECT topic_partition, msg_offset, msg_key AS guid,
        json_extract_string(v, '$.id') AS event_id, ts,
        json_extract_string(v, '$.type') AS event_type,
        json_extract_string(v, '$.data.eventProcessingOptions.consentedData') AS consent,
        json_extract_string(v, '$.data.eventData.user.userId') AS user_id,
        json_extract_string(v, '$.data.eventData.user.sessionId') AS session_id,
        json_extract_string(v, '$.data.eventData.pageInfo.pageName') AS page_name,
        json_extract_string(v, '$.data.eventData.pageInfo.locale') AS locale,
        json_extract_string(v, '$.data.eventData.device.userAgent') AS user_agent,
        json_extract_string(v, '$.data.eventData.device.deviceClass') AS device_class,
        json_extract_string(v, '$.data.eventData.device.operatingSystemName') AS os_name,
        json_extract_string(v, '$.data.eventData.device.operatingSystemVersion') AS os_version,
        json_extract_string(v, '$.data.eventData.device.screenResolution') AS screen_resolution,
        json_extract_string(v, '$.data.eventData.geoLocation.country') AS country,
        json_extract_string(v, '$.data.eventData.geoLocation.city') AS city,
        json_extract_string(v, '$.data.eventData.geoLocation.continent') AS continent,
        json_extract_string(v, '$.data.eventData.geoLocation.ipAddress') AS ip,
        json_extract_string(v, '$.data.eventData.geoLocation.timezone') AS tz,
        coalesce(json_extract_string(v, '$.data.eventData.event.datapointAppId'),
                 json_extract_string(v, '$.data.eventData.event.datapointAppID')) AS app_id,
        json_extract_string(v, '$.data.eventData.eventSource.digitalDataSource') AS data_source
    FROM e
    WHERE json_extract_string(v, '$.id') IS NOT NULL AND t IS NOT NULL
      AND coalesce(json_type(v, '$.data') <> 'NULL', false) AND ts IS NOT NULL
)
