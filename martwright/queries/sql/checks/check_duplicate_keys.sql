SELECT order_sk AS surrogate_key, order_id AS natural_key_value, count(*) AS occurrence_count,
    min(load_ts) AS first_seen, max(load_ts) AS last_seen,
    concat(order_id, ' was loaded ', count(*), ' times') AS failure_reason
FROM sales_versions
GROUP BY order_sk, order_id
HAVING count(*) > 1
