WITH st AS (
    SELECT guid,
        arg_max(device_class, (load_ts, event_id)) FILTER (WHERE device_class IS NOT NULL) AS dc,
        arg_max(user_agent, (load_ts, event_id)) FILTER (WHERE user_agent IS NOT NULL) AS ua
    FROM click_log WHERE guid IS NOT NULL GROUP BY guid
),
s AS (SELECT dc AS device_class, count(*) AS device_count, avg(length(ua)) AS avg_user_agent_length
      FROM st GROUP BY dc)
SELECT *, sha256(concat_ws(',', device_class, CAST(avg_user_agent_length AS VARCHAR))) AS device_fingerprint
FROM s
