placed AS (
    SELECT ip, session_id,
        make_timestamp((epoch_us(ts) // 900000000 - k) * 900000000) AT TIME ZONE 'UTC' AS window_start
    FROM events, (SELECT unnest(generate_series(0, 3)) AS k)
    WHERE VALID_IP(ip) AND session_id IS NOT NULL
),
window_counts AS (
    SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, ip,
        count(DISTINCT session_id) AS sessions
    FROM placed GROUP BY window_start, ip
)
