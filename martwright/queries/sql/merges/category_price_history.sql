WITH observations AS (
    SELECT DISTINCT ON (product_id, load_ts) *, (category_name, cost_price, retail_price) AS state
    FROM category_versions
    ORDER BY record_id DESC, last_updated DESC, category_name DESC, cost_price DESC, retail_price DESC
), changes AS (
    FROM observations
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY product_id ORDER BY load_ts)
)
SELECT product_id, load_ts AS effective_from,
    lead(load_ts) OVER (PARTITION BY product_id ORDER BY load_ts) AS effective_to,
    category_name, cost_price, retail_price, effective_to IS NULL AS is_current
FROM changes
