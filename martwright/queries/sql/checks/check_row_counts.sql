SELECT order_date AS period, coalesce(enriched, 0) AS source_rows, coalesce(raw, 0) AS compare_rows,
    source_rows - compare_rows AS row_diff,
    abs(@ratio(100 * row_diff, compare_rows, 28, 2)) AS pct_diff,
    0::DECIMAL(8, 2) AS allowed_threshold_pct
FROM (SELECT order_date, count(*) AS enriched FROM sales_enriched GROUP BY ALL)
FULL JOIN (
    SELECT order_date, count(*) AS raw FROM typed_sales WHERE record_id IS NULL GROUP BY ALL
) USING (order_date)
WHERE row_diff <> 0
