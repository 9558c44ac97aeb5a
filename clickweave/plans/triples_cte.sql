docs AS (
    SELECT file_path, body,
        coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS is_obj
    FROM event_files WHERE ends_with(file_path, '.json')
),
parsed AS (
    SELECT body AS d,
        json_extract_string(body, '$.id') AS id,
        json_extract_string(body, '$.timestamp') AS ts,
        json_extract_string(body, '$.type') AS typ,
        coalesce(json_type(body, '$.data.eventData') = 'OBJECT'
                 AND len(json_keys(body, '$.data.eventData')) > 0, false) AS has_ed,
        coalesce(json_type(body, '$.data.eventData.pageInfo') = 'OBJECT'
                 AND len(json_keys(body, '$.data.eventData.pageInfo')) > 0, false) AS has_pi,
        coalesce(json_type(body, '$.data.geoLocation') = 'OBJECT'
                 AND len(json_keys(body, '$.data.geoLocation')) > 0, false) AS has_geo
    FROM docs WHERE is_obj
),
good AS (
    SELECT *,
        '_:event' || substr(sha256('event:' || id), 1, 32) AS ev,
        '_:eventData' || substr(sha256('eventData:' || id), 1, 32) AS ed,
        '_:pageInfo' || substr(sha256('pageInfo:' || id), 1, 32) AS pi,
        '_:device' || substr(sha256('device:' || id), 1, 32) AS dev,
        '_:geoLocation' || substr(sha256('geoLocation:' || id), 1, 32) AS geo
    FROM parsed WHERE id IS NOT NULL AND ts IS NOT NULL AND typ IS NOT NULL
),
all_triples AS (
    SELECT ev AS subject, 'dgraph.type' AS predicate, 'Event' AS object, false AS is_node FROM good
    UNION ALL SELECT ev, 'id', id, false FROM good
    UNION ALL SELECT ev, 'timestamp', ts, false FROM good
    UNION ALL SELECT ev, 'type', typ, false FROM good
    UNION ALL SELECT ev, 'hasEventData', ed, true FROM good WHERE has_ed
    UNION ALL SELECT ed, 'dgraph.type', 'EventData', false FROM good WHERE has_ed
    UNION ALL SELECT ed, 'datapointAppID', coalesce(json_extract_string(d, '$.data.eventData.datapointAppID'), ''), false FROM good WHERE has_ed
    UNION ALL SELECT ed, 'clickName', coalesce(json_extract_string(d, '$.data.eventData.clickName'), ''), false FROM good WHERE has_ed
    UNION ALL SELECT ed, 'hasPageInfo', pi, true FROM good WHERE has_ed AND has_pi
    UNION ALL SELECT pi, 'dgraph.type', 'PageInfo', false FROM good WHERE has_ed AND has_pi
    UNION ALL SELECT pi, 'country', coalesce(json_extract_string(d, '$.data.eventData.pageInfo.country'), ''), false FROM good WHERE has_ed AND has_pi
    UNION ALL SELECT pi, 'city', coalesce(json_extract_string(d, '$.data.eventData.pageInfo.city'), ''), false FROM good WHERE has_ed AND has_pi
    UNION ALL SELECT pi, 'locale', coalesce(json_extract_string(d, '$.data.eventData.pageInfo.locale'), ''), false FROM good WHERE has_ed AND has_pi
    UNION ALL SELECT ev, 'hasDevice', dev, true FROM good
    UNION ALL SELECT dev, 'dgraph.type', 'Device', false FROM good
    UNION ALL SELECT dev, 'userAgent', coalesce(json_extract_string(d, '$.data.userAgent'), ''), false FROM good
    UNION ALL SELECT dev, 'deviceClass', coalesce(json_extract_string(d, '$.data.deviceClass'), ''), false FROM good
    UNION ALL SELECT ev, 'hasGeoLocation', geo, true FROM good WHERE has_geo
    UNION ALL SELECT geo, 'dgraph.type', 'GeoLocation', false FROM good WHERE has_geo
    UNION ALL SELECT geo, 'country', coalesce(json_extract_string(d, '$.data.geoLocation.country'), ''), false FROM good WHERE has_geo
    UNION ALL SELECT geo, 'region', coalesce(json_extract_string(d, '$.data.geoLocation.region'), ''), false FROM good WHERE has_geo
    UNION ALL SELECT geo, 'continent', coalesce(json_extract_string(d, '$.data.geoLocation.continent'), ''), false FROM good WHERE has_geo
),
triples AS (SELECT DISTINCT subject, predicate, object, is_node FROM all_triples)
