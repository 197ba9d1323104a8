-- uses: assessed_lines
SELECT state_code, customer_type, year(txn_date)::INT AS yr,
       count(*) AS detail_rows,
       count(DISTINCT customer_id) AS num_customers,
       sum(line_amount)::DECIMAL(18, 2) AS sales,
       sum(tax_collected)::DECIMAL(18, 2) AS tax_collected
FROM assessed_lines
GROUP BY ALL
