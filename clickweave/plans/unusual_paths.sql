WITH {clicks}, {sessions},
support AS (SELECT path, count(*) AS support FROM sessions GROUP BY path)
SELECT s.session_id, s.path,
    len(list_distinct(s.path)) < len(s.path) AS repeats_step,
    p.support, p.support < 2 AS rare
FROM sessions s JOIN support p ON s.path = p.path
WHERE len(list_distinct(s.path)) < len(s.path) OR p.support < 2
