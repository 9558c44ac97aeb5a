WITH per_ms AS (
    SELECT user_id AS row_key, epoch_us(event_ts) // 1000 AS ms, arg_max(click_name, event_id) AS value
    FROM click_log WHERE user_id IS NOT NULL
    GROUP BY user_id, epoch_us(event_ts) // 1000
),
latest AS (SELECT row_key, arg_max(value, ms) AS value, max(ms) AS ms FROM per_ms GROUP BY row_key)
SELECT row_key, 'cf1' AS family, 'value_' || ms::VARCHAR AS qualifier, value FROM per_ms
UNION ALL SELECT row_key, 'cf1', 'latest_value', value FROM latest
UNION ALL SELECT row_key, 'cf1', 'latest_timestamp', ms::VARCHAR FROM latest
