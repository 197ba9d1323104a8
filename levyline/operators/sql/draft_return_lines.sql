-- uses: exposed_lines
SELECT jurisdiction_id, year(txn_date)::INT AS yr, month(txn_date)::INT AS mo, tax_category,
       sum(line_amount)::DECIMAL(18, 2) AS gross_sales,
       sum(if(covered, line_amount, 0))::DECIMAL(18, 2) AS exempt_sales,
       sum(if(NOT covered AND rate_id IS NULL, line_amount, 0))::DECIMAL(18, 2) AS unrated_sales,
       sum(if(NOT covered AND is_taxable <> 1, line_amount, 0))::DECIMAL(18, 2) AS nontaxable_sales,
       sum(if(NOT covered AND is_taxable = 1, line_amount, 0))::DECIMAL(18, 2) AS taxable_sales,
       round(sum(if(NOT covered AND is_taxable = 1, statutory, 0)), 2)::DECIMAL(18, 2) AS tax_due,
       sum(tax_collected)::DECIMAL(18, 2) AS tax_collected
FROM exposed_lines
GROUP BY ALL
