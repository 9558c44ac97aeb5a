WITH {clicks},
consenting AS (
    SELECT guid FROM clicks WHERE guid <> ''
    QUALIFY row_number() OVER (PARTITION BY guid ORDER BY event_ts DESC, event_id DESC) = 1 AND upper(trim(consent)) = 'YES'
),
links AS (SELECT guid, customer_id FROM guid_customers UNION ALL SELECT guid, customer_id FROM guid_customer_updates),
gone AS (SELECT guid FROM links SEMI JOIN erasure_requests USING (customer_id))
SELECT event_id, partition_date, load_ts, guid, event_ts, event_type, session_id, user_id, click_name, page_name,
    page_url, locale, user_agent, device_class, os_name, os_version, browser_name, browser_version,
    screen_resolution, viewport, CASE WHEN VALID_IP(ip) THEN regexp_replace(ip, '[0-9]+$', 'X') END AS ip_masked,
    continent, country, region, city, tz, postal_code, app_id, data_source, consent
FROM clicks
WHERE guid IN (SELECT guid FROM consenting) AND guid NOT IN (SELECT guid FROM gone)
    AND coalesce(TRY_CAST(user_id AS BIGINT), -1) NOT IN (SELECT customer_id FROM erasure_requests)
