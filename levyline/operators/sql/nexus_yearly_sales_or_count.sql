-- uses: shipped_invoices, lowest_thresholds
WITH tested AS (
    SELECT state_code, year(txn_date)::INT AS yr, txn_date, amount,
           sum(amount) OVER so_far >= sales_limit AS by_sales,
           coalesce(count(*) OVER so_far >= count_limit, false) AS by_count,
           if(state_code = 'NY' AND count_limit IS NOT NULL,
              by_sales AND by_count, by_sales OR by_count) AS triggered
    FROM shipped_invoices JOIN lowest_thresholds USING (state_code)
    WINDOW so_far AS (PARTITION BY state_code, year(txn_date) ORDER BY txn_date)
)
SELECT state_code, yr,
       sum(amount)::DECIMAL(18, 2) AS year_sales,
       count(*) AS year_invoices,
       min(txn_date) FILTER (triggered) AS trigger_date,
       arg_min(if(by_sales AND by_count, 'BOTH', if(by_sales, 'SALES', 'COUNT')), txn_date)
           FILTER (triggered) AS trigger_reason
FROM tested
GROUP BY ALL
