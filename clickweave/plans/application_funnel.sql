WITH {clicks},
named AS (SELECT session_id, click_name, event_ts AS ts, event_id AS id FROM clicks WHERE session_id IS NOT NULL),
one AS (
    SELECT session_id, ts, id FROM named WHERE click_name = 'apply_start'
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY ts, id) = 1
),
two AS (
    SELECT n.session_id, n.ts, n.id, epoch_us(n.ts) - epoch_us(o.ts) AS wait
    FROM named n JOIN one o USING (session_id) WHERE n.click_name = 'apply_step' AND (n.ts, n.id) > (o.ts, o.id)
    QUALIFY row_number() OVER (PARTITION BY n.session_id ORDER BY n.ts, n.id) = 1
),
three AS (
    SELECT n.session_id, epoch_us(n.ts) - epoch_us(t.ts) AS wait
    FROM named n JOIN two t USING (session_id) WHERE n.click_name = 'apply_submit' AND (n.ts, n.id) > (t.ts, t.id)
    QUALIFY row_number() OVER (PARTITION BY n.session_id ORDER BY n.ts, n.id) = 1
),
steps AS (
    SELECT 1 AS step_no, 'apply_start' AS click_name, count(*) AS sessions, NULL AS wait FROM one
    UNION ALL SELECT 2, 'apply_step', count(*), median(wait) / 1000000 FROM two
    UNION ALL SELECT 3, 'apply_submit', count(*), median(wait) / 1000000 FROM three
)
SELECT step_no, click_name, sessions, sessions / nullif(first(sessions) OVER (ORDER BY step_no), 0) AS share,
    sessions - lead(sessions) OVER (ORDER BY step_no) AS lost, wait AS median_wait_s
FROM steps
