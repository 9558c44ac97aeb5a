WITH {clicks},
visits AS (SELECT click_name, count(*) AS visits FROM clicks GROUP BY click_name),
lasts AS (
    SELECT arg_max({'n': click_name}, (event_ts, event_id)).n AS click_name
    FROM clicks GROUP BY session_id
),
exits AS (SELECT click_name, count(*) AS exits FROM lasts GROUP BY click_name)
SELECT v.click_name, v.visits, coalesce(e.exits, 0) AS exits,
    coalesce(e.exits, 0) / v.visits AS exit_rate
FROM visits v LEFT JOIN exits e ON v.click_name IS NOT DISTINCT FROM e.click_name
