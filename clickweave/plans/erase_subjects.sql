WITH ec AS (SELECT DISTINCT customer_id FROM erasure_requests),
eg AS (
    SELECT guid FROM guid_customers WHERE customer_id IN (SELECT customer_id FROM ec)
    UNION SELECT guid FROM guid_customer_updates WHERE customer_id IN (SELECT customer_id FROM ec)
)
SELECT event_id, load_ts, guid, user_id FROM click_log c
WHERE NOT EXISTS (SELECT 1 FROM eg WHERE eg.guid = c.guid)
  AND NOT EXISTS (
      SELECT 1 FROM ec
      WHERE ec.customer_id = CASE WHEN regexp_full_match(c.user_id, '[+-]?[0-9]+')
                                  THEN TRY_CAST(c.user_id AS BIGINT) END)
