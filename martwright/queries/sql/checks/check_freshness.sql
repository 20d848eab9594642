SELECT current_ts_utc, latest_record_ts,
    date_diff('hour', date_trunc('hour', latest_record_ts), current_ts_utc) AS hours_since_latest,
    48 AS error_threshold_hours, 24 AS warn_threshold_hours,
    if(hours_since_latest > 48, 'ERROR', 'WARN') AS freshness_status
FROM (
    SELECT TIMESTAMP '2025-01-06 06:00:00' + to_days(unnest([0, 1, 2])) AS current_ts_utc,
        (SELECT max(created_at) FROM silver_sales) AS latest_record_ts
)
WHERE hours_since_latest > 24
