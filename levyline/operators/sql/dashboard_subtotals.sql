-- uses: assessed_lines
SELECT grouping(state, category, quarter)::INT AS grouping_level,
       coalesce(state, 'ALL') AS state_code,
       coalesce(category, 'ALL') AS tax_category,
       coalesce(quarter, 'ALL') AS period,
       count(DISTINCT transaction_id) AS num_invoices,
       sum(line_amount)::DECIMAL(18, 2) AS sales,
       sum(if(exemption_applied = 1, line_amount, 0))::DECIMAL(18, 2) AS exempt_sales,
       sum(tax_collected)::DECIMAL(18, 2) AS tax_collected
FROM (
    SELECT * RENAME (state_code AS state, tax_category AS category),
           strftime(txn_date, '%Y') || '-Q' || quarter(txn_date) AS quarter
    FROM assessed_lines
)
GROUP BY CUBE (state, category, quarter)
HAVING count(*) > 0
