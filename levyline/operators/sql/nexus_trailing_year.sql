-- uses: shipped_invoices, lowest_thresholds
WITH sales AS (
    SELECT state_code, year(txn_date) * 12 + month(txn_date) - 1 AS month_no,
           sum(amount) AS amount, count(*) AS invoices
    FROM shipped_invoices
    GROUP BY ALL
), calendar AS (
    SELECT state_code,
           unnest(generate_series(min(month_no), (SELECT max(month_no) FROM sales))) AS month_no
    FROM sales
    GROUP BY state_code
), rolling AS (
    SELECT c.state_code, c.month_no,
           sum(if(s.month_no = c.month_no, s.amount, 0))::DECIMAL(18, 2) AS month_sales,
           coalesce(sum(s.amount), 0)::DECIMAL(18, 2) AS trailing_sales,
           coalesce(sum(s.invoices), 0)::BIGINT AS trailing_invoices
    FROM calendar c
    LEFT JOIN sales s
      ON s.state_code = c.state_code AND s.month_no BETWEEN c.month_no - 11 AND c.month_no
    GROUP BY ALL
), tested AS (
    SELECT *, trailing_sales >= sales_limit AS is_over,
           lag(is_over, 1, false) OVER (PARTITION BY state_code ORDER BY month_no) AS was_over
    FROM rolling JOIN lowest_thresholds USING (state_code)
)
SELECT state_code, printf('%04d-%02d', month_no // 12, month_no % 12 + 1) AS period,
       month_sales, trailing_sales, trailing_invoices,
       if(is_over, if(was_over, 'OVER', 'ENTERED'), if(was_over, 'EXITED', 'UNDER')) AS nexus_state
FROM tested
