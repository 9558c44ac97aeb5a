WITH {events}, {alert_windows}
SELECT window_start, window_end, ip, sessions FROM window_counts WHERE sessions > 20
