WITH RECURSIVE {clicks},
links AS (
    SELECT DISTINCT 's:' || session_id AS a, 'd:' || device_id AS b FROM clicks WHERE session_id IS NOT NULL
    UNION SELECT DISTINCT 's:' || session_id, 'i:' || ip FROM clicks WHERE session_id IS NOT NULL AND ip <> ''
),
edges AS (SELECT a AS x, b AS y FROM links UNION SELECT b, a FROM links),
nodes AS (SELECT DISTINCT x AS n FROM edges),
reach(n, r) AS (
    SELECT n, n FROM nodes
    UNION
    SELECT e.x, reach.r FROM reach JOIN edges e ON e.y = reach.n
),
lab AS (SELECT n, min(r) AS comp FROM reach GROUP BY n),
s AS (SELECT substr(n, 3) AS session_id, comp FROM lab WHERE n LIKE 's:%')
SELECT session_id, min(session_id) OVER (PARTITION BY comp) AS group_id,
    count(*) OVER (PARTITION BY comp) AS group_size
FROM s
