-- uses: shipped_invoices, lowest_thresholds
SELECT state_code, sales_limit AS nexus_sales_threshold,
       sum(amount)::DECIMAL(18, 2) AS total_sales,
       min(txn_date) FILTER (so_far >= sales_limit) AS nexus_trigger_date,
       arg_min(so_far, txn_date) FILTER (so_far >= sales_limit)::DECIMAL(18, 2) AS sales_at_crossing
FROM (
    SELECT *, sum(amount) OVER (PARTITION BY state_code ORDER BY txn_date) AS so_far
    FROM shipped_invoices
)
JOIN lowest_thresholds USING (state_code)
GROUP BY state_code, sales_limit
