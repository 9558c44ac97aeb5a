WITH {events},
trimmed AS (SELECT trim(ip) AS ip, indicator, confidence FROM threat_feed),
feed AS (
    SELECT ip, list_sort(list_distinct(list(indicator))) AS indicators, max(confidence) AS max_confidence
    FROM trimmed WHERE VALID_IP(ip) GROUP BY ip
)
SELECT e.topic_partition, e.msg_offset, e.event_id, e.ip, f.indicators, f.max_confidence
FROM events e JOIN feed f ON e.ip = f.ip
