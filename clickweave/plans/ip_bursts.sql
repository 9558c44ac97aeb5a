WITH {clicks}, {sessions},
s AS (SELECT ip, session_id, start_ts FROM sessions WHERE VALID_IP(ip))
SELECT ip, session_id, start_ts, in_window FROM (
    SELECT *, count(*) OVER (PARTITION BY ip ORDER BY epoch_us(start_ts)
                             RANGE BETWEEN 600000000 PRECEDING AND CURRENT ROW) AS in_window
    FROM s)
WHERE in_window >= 5
