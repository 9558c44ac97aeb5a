WITH erased AS (SELECT DISTINCT customer_id FROM erasure_requests),
maps AS (SELECT guid, customer_id FROM guid_customers UNION SELECT guid, customer_id FROM guid_customer_updates),
names AS (SELECT customer_id, customer_id AS id, NULL AS guid FROM erased UNION ALL SELECT customer_id, NULL, guid FROM maps SEMI JOIN erased USING (customer_id)),
topics AS (
    SELECT 'event_messages' AS table_name, msg_key, CASE WHEN json_valid(msg_value) AND json_type(msg_value) = 'OBJECT' THEN msg_value END AS v FROM event_messages
    UNION ALL
    SELECT 'web_messages', msg_key, CASE WHEN json_valid(msg_value) AND json_type(msg_value) = 'OBJECT' THEN msg_value END FROM web_messages
),
held AS (
    SELECT 'guid_customers' AS table_name, [customer_id::VARCHAR] AS ids, [guid] AS guids FROM guid_customers
    UNION ALL SELECT 'guid_customer_updates', [customer_id::VARCHAR], [guid] FROM guid_customer_updates
    UNION ALL SELECT 'customer_accounts', [customer_id::VARCHAR], [] FROM customer_accounts
    UNION ALL SELECT 'fraud_incidents', [customer_id::VARCHAR], [] FROM fraud_incidents
    UNION ALL SELECT 'click_log', [user_id], [guid] FROM click_log
    UNION ALL SELECT 'store_cells', [row_key], [] FROM store_cells WHERE table_name = 'click_history'
    UNION ALL SELECT 'store_cells', [], [row_key] FROM store_cells WHERE table_name = 'device_state'
    UNION ALL SELECT table_name, [v ->> '$.data.eventData.user.userId', v ->> '$.user_id'], [msg_key, v ->> '$.guid'] FROM topics
),
rows AS (SELECT row_number() OVER () AS n, * FROM held),
hits AS (
    SELECT n, table_name, customer_id FROM (
        SELECT n, table_name, unnest(ids) AS id FROM rows
    ) r JOIN names ON names.id = CASE WHEN regexp_full_match(trim(r.id), '[+-]?[0-9]+') THEN TRY_CAST(trim(r.id) AS BIGINT) END
    UNION
    SELECT n, table_name, customer_id FROM (SELECT n, table_name, unnest(guids) AS guid FROM rows) r JOIN names USING (guid)
)
SELECT customer_id, table_name, count(*) AS row_count FROM hits GROUP BY ALL
