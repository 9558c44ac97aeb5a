WITH {triples},
events AS (SELECT subject FROM triples WHERE predicate = 'dgraph.type' AND object = 'Event')
SELECT t.subject,
    min(object) FILTER (WHERE predicate = 'id') AS event_id,
    min(object) FILTER (WHERE predicate = 'timestamp') AS timestamp,
    min(object) FILTER (WHERE predicate = 'type') AS type
FROM triples t SEMI JOIN events e ON t.subject = e.subject
WHERE predicate IN ('id', 'timestamp', 'type') AND NOT is_node
GROUP BY t.subject
