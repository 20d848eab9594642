WITH observations AS (
    FROM customer_versions
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, load_ts
        ORDER BY record_id DESC NULLS LAST, status DESC NULLS LAST, customer_email DESC NULLS LAST
    ) = 1
), changes AS (
    FROM observations
    WINDOW in_time AS (PARTITION BY customer_id ORDER BY load_ts)
    QUALIFY row_number() OVER in_time = 1
        OR status IS DISTINCT FROM lag(status) OVER in_time
        OR customer_email IS DISTINCT FROM lag(customer_email) OVER in_time
)
SELECT customer_id, load_ts AS effective_from,
    lead(load_ts) OVER (PARTITION BY customer_id ORDER BY load_ts) AS effective_to,
    status, customer_email, effective_to IS NULL AS is_current
FROM changes
