WITH {clicks}, {resolved},
activity AS (
    SELECT r.customer_id, count(*) AS clicks, count(DISTINCT r.guid) AS guids, count(DISTINCT r.session_id) AS sessions,
        count(DISTINCT c.device_id) AS devices, count(*) FILTER (WHERE r.click_name = 'apply_submit') AS applications,
        count(*) FILTER (WHERE c.event_type = 'ERROR') AS errors, min(r.event_ts) AS first_ts, max(r.event_ts) AS last_ts
    FROM resolved r JOIN clicks c USING (event_id) WHERE r.reason IS NULL GROUP BY r.customer_id
),
reports AS (SELECT customer_id, count(*) AS incidents FROM fraud_incidents GROUP BY customer_id)
SELECT a.customer_id, a.status, a.segment, coalesce(clicks, 0) AS clicks, coalesce(guids, 0) AS guids,
    coalesce(sessions, 0) AS sessions, coalesce(devices, 0) AS devices, coalesce(applications, 0) AS applications,
    coalesce(errors, 0) AS errors, first_ts, last_ts, coalesce(incidents, 0) AS incidents
FROM customer_accounts a LEFT JOIN activity USING (customer_id) LEFT JOIN reports USING (customer_id)
