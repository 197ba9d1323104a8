-- uses: shipped_invoices, lowest_thresholds
WITH progress AS (
    SELECT t.state_code,
           coalesce(sum(s.amount), 0)::DECIMAL(18, 2) AS sales_to_date,
           sum(if(s.txn_date > DATE '2026-06-21' - 365, s.amount, 0))::DECIMAL(18, 2)
               AS recent_sales,
           greatest(min(t.sales_limit) - sales_to_date, 0)::DECIMAL(18, 2) AS remaining_sales
    FROM lowest_thresholds t
    LEFT JOIN shipped_invoices s ON s.state_code = t.state_code AND s.txn_date <= DATE '2026-06-21'
    GROUP BY t.state_code
)
SELECT *,
       CASE WHEN remaining_sales = 0 THEN 0
            WHEN recent_sales > 0
            THEN ((remaining_sales::DECIMAL(28, 2) * 36500)::HUGEINT - 1)
                 // (recent_sales * 100)::HUGEINT + 1
       END::BIGINT AS days_to_threshold
FROM progress
