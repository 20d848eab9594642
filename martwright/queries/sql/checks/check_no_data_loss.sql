SELECT *, source_rows - target_rows AS rows_lost,
    @ratio(100 * rows_lost, source_rows, 8, 2) AS pct_lost, 0::DECIMAL(8, 2) AS tolerance_pct,
    concat('only ', target_rows, ' of ', source_rows, ' source rows were loaded') AS failure_reason
FROM (
    SELECT order_date AS period, count(*) AS source_rows,
        if(order_date IS NULL, 0, count(order_id)) AS target_rows
    FROM typed_sales WHERE record_id IS NULL GROUP BY order_date
)
WHERE pct_lost > 0
