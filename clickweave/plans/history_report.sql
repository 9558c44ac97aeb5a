WITH {points}
SELECT row_key, ts, 'Value at ' || ts::VARCHAR || ': ' || value AS line FROM points
WHERE starts_with(row_key, '1')
ORDER BY row_key, ts
