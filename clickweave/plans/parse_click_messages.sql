WITH {events}
SELECT * FROM events
