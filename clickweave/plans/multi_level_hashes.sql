WITH d AS (
    SELECT row_key,
        arg_max(value, cell_ts) FILTER (WHERE family = 'cf' AND qualifier = 'userAgent') AS ua,
        arg_max(value, cell_ts) FILTER (WHERE family = 'cf' AND qualifier = 'deviceClass') AS dc,
        arg_max(value, cell_ts) FILTER (WHERE family = 'cf' AND qualifier = 'operatingSystemName') AS osn,
        arg_max(value, cell_ts) FILTER (WHERE family = 'cf' AND qualifier = 'operatingSystemVersion') AS osv,
        arg_max(value, cell_ts) FILTER (WHERE family = 'cf' AND qualifier = 'screenResolution') AS sr,
        arg_max(value, cell_ts) FILTER (WHERE family = 'cf' AND qualifier = 'geoLocation') AS geo,
        arg_max(value, cell_ts) FILTER (WHERE family = 'cf' AND qualifier = 'datapointAppID') AS app,
        arg_max(value, cell_ts) FILTER (WHERE family = 'cf' AND qualifier = 'datapointDataSource') AS src
    FROM store_cells WHERE table_name = 'device_state' GROUP BY row_key
),
g AS (
    SELECT *, coalesce(CASE WHEN json_valid(geo) THEN json_type(geo) = 'OBJECT' ELSE false END, false) AS geo_ok FROM d
)
SELECT row_key,
    sha256(concat_ws('|', ua, dc, osn, osv, sr)) AS primary_hash,
    sha256(concat_ws('|',
        CASE WHEN geo_ok THEN geo ->> '$.country' END,
        CASE WHEN geo_ok THEN geo ->> '$.region' END,
        CASE WHEN geo_ok THEN geo ->> '$.continent' END)) AS geo_hash,
    sha256(concat_ws('|', app, src)) AS app_context_hash
FROM g
