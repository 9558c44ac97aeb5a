SELECT table_name, count(DISTINCT row_key) AS rows FROM store_cells GROUP BY table_name
