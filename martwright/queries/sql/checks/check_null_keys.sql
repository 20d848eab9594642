SELECT NULL::VARCHAR AS null_surrogate_key, count(*) AS affected_rows,
    min(load_ts) AS earliest_affected_load, max(load_ts) AS latest_affected_load,
    concat(count(*), ' rows have no product_sk') AS failure_reason
FROM sales_versions
WHERE record_id IS NOT NULL AND product_sk NOT IN (SELECT product_sk FROM silver_products)
HAVING count(*) > 0
