SELECT * EXCLUDE (record_id) FROM customer_versions
WHERE record_id IS NULL
    OR load_ts > (SELECT coalesce(max(load_ts), '1900-01-01') FROM silver_customers)
QUALIFY rank() OVER (PARTITION BY customer_sk ORDER BY load_ts DESC, record_id DESC) = 1
