-- Any streamed version replaces the first load, whatever its time.
FROM sales_versions
QUALIFY rank() OVER (PARTITION BY order_sk ORDER BY record_id IS NULL, load_ts DESC, record_id DESC) = 1
