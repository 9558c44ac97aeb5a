WITH {refreshed}
SELECT guid, customer_id, updated_at FROM refreshed
