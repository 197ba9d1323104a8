-- uses: shipped_invoices
SELECT DISTINCT ON (state_code) *
FROM (
    SELECT state_code, txn_date AS nexus_trigger_date,
           sum(amount) OVER so_far::DECIMAL(18, 2) AS sales_at_crossing,
           nexus_sales_threshold
    FROM shipped_invoices
    WINDOW so_far AS (PARTITION BY state_code ORDER BY txn_date, nexus_sales_threshold)
)
WHERE sales_at_crossing >= nexus_sales_threshold
ORDER BY nexus_trigger_date, nexus_sales_threshold
