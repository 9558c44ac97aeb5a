WITH {clicks},
trimmed AS (SELECT trim(ip) AS ip, indicator, confidence FROM threat_feed),
feed AS (
    SELECT ip, list_sort(list_distinct(list(indicator))) AS indicators, max(confidence) AS max_confidence
    FROM trimmed WHERE VALID_IP(ip) GROUP BY ip
)
SELECT c.event_id, c.ip, f.indicators, f.max_confidence FROM clicks c JOIN feed f ON c.ip = f.ip
