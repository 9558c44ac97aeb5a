WITH {clicks}, {sessions}
SELECT ip, f.device_class AS metric_value, count(*) AS sessions FROM sessions WHERE VALID_IP(ip) GROUP BY ALL
