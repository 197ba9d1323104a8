-- uses: assessed_lines
SELECT state_code,
       row_number() OVER (PARTITION BY state_code ORDER BY sum(billing_error) DESC, product_id)::INT
           AS state_rank,
       product_id, sku, tax_category,
       count(*) AS finding_rows,
       sum(billing_error)::DECIMAL(18, 2) AS undercollected_tax
FROM assessed_lines
WHERE billing_error > 0
GROUP BY state_code, product_id, sku, tax_category
QUALIFY state_rank <= 10
