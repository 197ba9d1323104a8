-- uses: assessed_lines
SELECT state_code,
       count(DISTINCT transaction_id) AS num_invoices,
       sum(line_amount)::DECIMAL(18, 2) AS gross_sales,
       coalesce(sum(line_amount) FILTER (is_taxable = 1), 0)::DECIMAL(18, 2) AS taxable_base,
       sum(tax_collected)::DECIMAL(18, 2) AS tax_collected
FROM assessed_lines
GROUP BY ALL
