WITH d AS (
    SELECT row_key,
        arg_max(value, cell_ts) FILTER (WHERE family = 'cf' AND qualifier = 'userAgent') AS userAgent,
        arg_max(value, cell_ts) FILTER (WHERE family = 'cf' AND qualifier = 'deviceClass') AS deviceClass,
        arg_max(value, cell_ts) FILTER (WHERE family = 'cf' AND qualifier = 'operatingSystemName') AS operatingSystemName,
        arg_max(value, cell_ts) FILTER (WHERE family = 'cf' AND qualifier = 'screenResolution') AS screenResolution
    FROM store_cells WHERE table_name = 'device_state' GROUP BY row_key
)
SELECT row_key, userAgent, deviceClass, operatingSystemName, screenResolution,
    sha256(concat_ws(',', userAgent, deviceClass, operatingSystemName, screenResolution)) AS device_fingerprint
FROM d
