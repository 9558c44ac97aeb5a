WITH {points},
ids AS (SELECT DISTINCT row_key AS id FROM store_cells WHERE table_name = 'click_history'),
matched AS (SELECT i.id, p.ts, arg_max(p.value, p.row_key) AS value
            FROM ids i JOIN points p ON starts_with(p.row_key, i.id)
            GROUP BY i.id, p.ts)
SELECT id, map_from_entries(list((ts, value))) AS history FROM matched GROUP BY id
