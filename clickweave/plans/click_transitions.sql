WITH {clicks},
steps AS (
    SELECT click_name AS from_click,
        lead(click_name) OVER w AS to_click,
        lead(1) OVER w AS has_next
    FROM clicks WHERE session_id IS NOT NULL
    WINDOW w AS (PARTITION BY session_id ORDER BY event_ts, event_id)
)
SELECT from_click, to_click, count(*) AS transitions
FROM steps WHERE has_next IS NOT NULL GROUP BY from_click, to_click
