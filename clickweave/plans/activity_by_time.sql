WITH {clicks}, {sessions}, {hourly}
SELECT period, sessions, CAST(dense_rank() OVER (ORDER BY sessions DESC) AS INTEGER) AS rank FROM hourly
