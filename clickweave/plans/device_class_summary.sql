WITH d AS (
    SELECT row_key,
        arg_max(value, cell_ts) FILTER (WHERE family = 'cf' AND qualifier = 'userAgent') AS ua,
        arg_max(value, cell_ts) FILTER (WHERE family = 'cf' AND qualifier = 'deviceClass') AS dc
    FROM store_cells WHERE table_name = 'device_state' GROUP BY row_key
),
s AS (SELECT dc AS device_class, count(row_key) AS device_count, avg(length(ua)) AS avg_user_agent_length
      FROM d GROUP BY dc)
SELECT *, sha256(concat_ws(',', device_class, CAST(avg_user_agent_length AS VARCHAR))) AS device_fingerprint
FROM s
