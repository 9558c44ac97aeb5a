WITH {clicks},
latest AS (
    SELECT guid, arg_max({'c': consent}, (event_ts, event_id)).c AS consent
    FROM clicks WHERE guid <> '' GROUP BY guid
)
SELECT c.event_id, c.guid, c.event_ts, c.consent
FROM clicks c JOIN latest l ON c.guid = l.guid
WHERE upper(trim(l.consent)) IN ('YES')
