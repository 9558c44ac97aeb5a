WITH {repair},
ids AS (
    SELECT json_extract_string(CASE status WHEN 'valid' THEN json_column ELSE fixed END, '$.id') AS id
    FROM repaired WHERE status IN ('valid', 'repaired')
),
nodes AS (SELECT DISTINCT id, '_:event' || substr(sha256('event:' || id), 1, 32) AS ev FROM ids WHERE id IS NOT NULL)
SELECT ev AS subject, 'dgraph.type' AS predicate, 'Event' AS object, false AS is_node FROM nodes
UNION ALL SELECT ev, 'id', id, false FROM nodes
