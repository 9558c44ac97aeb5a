refreshed AS (
    SELECT guid, arg_max(customer_id, (updated_at, src, customer_id)) AS customer_id,
        max(updated_at) AS updated_at
    FROM (SELECT guid, customer_id, updated_at, 0 AS src FROM guid_customers
          UNION ALL SELECT guid, customer_id, updated_at, 1 FROM guid_customer_updates)
    GROUP BY guid
)
