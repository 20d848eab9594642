SELECT *, TIMESTAMP '2025-01-06 06:00:00' AS load_ts FROM raw_customers
