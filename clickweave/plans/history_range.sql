WITH {points}
SELECT row_key, ts, value FROM points
WHERE starts_with(row_key, '1') AND ts BETWEEN 0 AND 9223372036854775807
ORDER BY row_key, ts
