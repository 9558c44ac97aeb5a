WITH {events},
flat AS (
    SELECT json_extract_string(v, '$.event_id') AS event_id, TRY_CAST(json_extract_string(v, '$.event_ts') AS TIMESTAMPTZ) AS ts
    FROM p ANTI JOIN events USING (topic_partition, msg_offset)
    WHERE regexp_full_match(coalesce(json_extract_string(v, '$.event_ts'), ''),
        '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)')
),
topic AS (SELECT event_id, ts FROM events UNION ALL SELECT event_id, ts FROM flat WHERE event_id IS NOT NULL AND ts IS NOT NULL),
found AS (
    SELECT event_id, CAST(min(ts) AT TIME ZONE 'UTC' AS DATE) AS day, bool_or(log) AS log, bool_or(NOT log) AS topic
    FROM (SELECT event_id, event_ts AS ts, true AS log FROM click_log UNION ALL SELECT event_id, ts, false FROM topic)
    GROUP BY event_id
)
SELECT day, count(*) FILTER (log AND topic) AS in_both, count(*) FILTER (NOT topic) AS only_log,
    count(*) FILTER (NOT log) AS only_topic, count(*) FILTER (NOT (log AND topic)) / count(*) AS missing_share
FROM found GROUP BY day
