SELECT DISTINCT * EXCLUDE (record_id, load_ts, sales_channel) FROM sales_deliveries
