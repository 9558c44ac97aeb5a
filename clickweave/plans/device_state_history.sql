WITH t AS (
    SELECT row_key, cell_ts,
        max(value) FILTER (WHERE qualifier = 'userAgent') AS ua,
        max(value) FILTER (WHERE qualifier = 'deviceClass') AS dc,
        max(value) FILTER (WHERE qualifier = 'operatingSystemName') AS osn,
        max(value) FILTER (WHERE qualifier = 'operatingSystemVersion') AS osv,
        max(value) FILTER (WHERE qualifier = 'screenResolution') AS sr
    FROM store_cells
    WHERE table_name = 'device_state' AND family = 'cf' AND value IS NOT NULL AND qualifier IN
        ('userAgent', 'deviceClass', 'operatingSystemName', 'operatingSystemVersion', 'screenResolution')
    GROUP BY row_key, cell_ts
),
held AS (
    SELECT row_key, cell_ts, last_value(ua IGNORE NULLS) OVER w AS ua, last_value(dc IGNORE NULLS) OVER w AS dc,
        last_value(osn IGNORE NULLS) OVER w AS osn, last_value(osv IGNORE NULLS) OVER w AS osv, last_value(sr IGNORE NULLS) OVER w AS sr
    FROM t WINDOW w AS (PARTITION BY row_key ORDER BY cell_ts)
),
starts AS (
    SELECT * FROM held
    QUALIFY row(ua, dc, osn, osv, sr) IS DISTINCT FROM lag(row(ua, dc, osn, osv, sr)) OVER (PARTITION BY row_key ORDER BY cell_ts)
)
SELECT row_key, cell_ts AS valid_from, lead(cell_ts) OVER (PARTITION BY row_key ORDER BY cell_ts) AS valid_to,
    ua AS userAgent, dc AS deviceClass, osn AS operatingSystemName, osv AS operatingSystemVersion, sr AS screenResolution,
    sha256(concat_ws('|', ua, dc, osn, osv, sr)) AS primary_hash
FROM starts
