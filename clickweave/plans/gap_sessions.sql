WITH {clicks},
ordered AS (
    SELECT guid, event_ts, event_id, click_name,
        lag(event_ts) OVER (PARTITION BY guid ORDER BY event_ts, event_id) AS prev_ts
    FROM clicks WHERE guid <> ''
),
numbered AS (
    SELECT *, sum(CASE WHEN prev_ts IS NULL OR epoch_us(event_ts) - epoch_us(prev_ts) > 1800000000
                       THEN 1 ELSE 0 END)
              OVER (PARTITION BY guid ORDER BY event_ts, event_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
    FROM ordered
)
SELECT guid, CAST(session_no AS INTEGER) AS session_no, min(event_ts) AS start_ts,
    max(event_ts) AS end_ts, count(*) AS clicks,
    coalesce(bool_or(click_name = 'apply_submit'), false) AS converted
FROM numbered GROUP BY guid, session_no
