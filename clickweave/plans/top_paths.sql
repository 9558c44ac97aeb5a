WITH {clicks}, {sessions},
cut AS (
    SELECT
        CASE WHEN list_position(path, 'apply_submit') > 0 THEN 'converted' ELSE 'exit' END AS outcome,
        CASE WHEN list_position(path, 'apply_submit') > 0
             THEN path[1:list_position(path, 'apply_submit')] ELSE path END AS path
    FROM sessions
),
counted AS (SELECT outcome, path, count(*) AS sessions FROM cut GROUP BY outcome, path)
SELECT outcome, CAST(rank AS INTEGER) AS rank, path, sessions FROM (
    SELECT *, row_number() OVER (PARTITION BY outcome ORDER BY sessions DESC, path ASC) AS rank
    FROM counted)
WHERE rank <= 10
