WITH {triples},
starts AS (SELECT DISTINCT subject AS node FROM triples WHERE predicate = 'dgraph.type' AND object = 'Event'),
hop1 AS (
    SELECT DISTINCT s.node AS start, t.object AS node
    FROM starts s JOIN triples t ON t.subject = s.node AND t.predicate = 'hasEventData' AND t.is_node
)
SELECT DISTINCT h.start, t.object AS node
FROM hop1 h JOIN triples t ON t.subject = h.node AND t.predicate = 'hasPageInfo' AND t.is_node
