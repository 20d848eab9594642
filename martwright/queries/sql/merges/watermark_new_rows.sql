FROM (
    SELECT record_id, order_id, @timestamp(created_at) AS created_at,
        (SELECT coalesce(max(created_at), '1900-01-01') FROM silver_sales) AS high_water_mark
    FROM sales_deliveries
)
WHERE created_at > high_water_mark
