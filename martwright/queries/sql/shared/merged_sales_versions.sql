-- The rows of the first load tie with each other, so untouched repeats all stay.
FROM sales_versions
WHERE record_id IS NULL OR load_ts > (SELECT coalesce(max(load_ts), '1900-01-01') FROM silver_sales)
QUALIFY rank() OVER (PARTITION BY order_sk ORDER BY load_ts DESC, record_id DESC) = 1
