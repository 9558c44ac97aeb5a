WITH {events},
once AS (SELECT guid, event_id, min(ts) AS ts FROM events WHERE guid <> '' GROUP BY guid, event_id),
ordered AS (SELECT *, lag(ts) OVER (PARTITION BY guid ORDER BY ts, event_id) AS prev_ts FROM once),
numbered AS (
    SELECT *, sum(CASE WHEN prev_ts IS NULL OR epoch_us(ts) - epoch_us(prev_ts) > 1800000000 THEN 1 ELSE 0 END)
        OVER (PARTITION BY guid ORDER BY ts, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
    FROM ordered
)
SELECT guid, min(ts) AS session_start, max(ts) + INTERVAL 30 MINUTES AS session_end, count(*) AS events
FROM numbered GROUP BY guid, n
