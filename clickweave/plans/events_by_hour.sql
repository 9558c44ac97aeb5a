WITH {triples},
events AS (SELECT subject FROM triples WHERE predicate = 'dgraph.type' AND object = 'Event'),
stamps AS (
    SELECT DISTINCT subject,
        CASE WHEN regexp_full_match(object,
            '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)')
             THEN TRY_CAST(object AS TIMESTAMPTZ) END AS ts
    FROM triples WHERE predicate = 'timestamp' AND subject IN (SELECT subject FROM events)
),
ids AS (SELECT subject, min(object) AS event_id FROM triples WHERE predicate = 'id' GROUP BY subject)
SELECT s.subject, i.event_id, s.ts,
    (date_trunc('hour', s.ts AT TIME ZONE 'UTC')) AT TIME ZONE 'UTC' AS hour
FROM stamps s LEFT JOIN ids i ON s.subject = i.subject
WHERE s.ts BETWEEN TIMESTAMPTZ '2026-03-01 00:00:00+00' AND TIMESTAMPTZ '2026-04-01 00:00:00+00'
