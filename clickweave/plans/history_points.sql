WITH {points}
SELECT row_key, ts, value FROM points
