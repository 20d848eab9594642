SELECT @key(customer_id) AS customer_sk, @trim(customer_id) AS customer_id,
    @trim(customer_name) AS customer_name, @lower(customer_email) AS customer_email,
    @lower(status) AS status, @lower(status) = 'active' AS is_active,
    @date(start_date) AS valid_from, @date(end_date) AS valid_to, load_ts, record_id
FROM (
    SELECT *, TIMESTAMP '2025-01-06 06:00:00' AS load_ts FROM raw_customers
    UNION ALL BY NAME FROM customer_deliveries
)
WHERE customer_id IS NOT NULL
