WITH {clicks}, {resolved}, {timeline}
SELECT * FROM timeline
