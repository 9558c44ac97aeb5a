rep AS (
    SELECT row_no, json_column,
        replace(replace(json_column, '\"', '"'), '\n', '') AS fixed
    FROM sheet_rows
),
repaired AS (
    SELECT row_no,
        CASE WHEN coalesce(CASE WHEN json_valid(json_column) THEN json_type(json_column) = 'OBJECT' END, false) THEN 'valid'
             WHEN coalesce(CASE WHEN json_valid(fixed) THEN json_type(fixed) = 'OBJECT' END, false) THEN 'repaired'
             ELSE 'rejected' END AS status,
        json_column, fixed
    FROM rep
)
