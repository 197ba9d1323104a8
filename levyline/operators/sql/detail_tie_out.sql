-- uses: assessed_lines
WITH in_view AS (
    SELECT line_id, count(*) AS copies, count(rate_id) AS rates, sum(line_amount) AS shown
    FROM assessed_lines
    GROUP BY ALL
), classed AS (
    SELECT l.*, v.copies, v.shown,
           CASE WHEN i.transaction_id IS NULL THEN 'NO_INVOICE'
                WHEN i.customer_id NOT IN (SELECT customer_id FROM customers) THEN 'NO_CUSTOMER'
                WHEN i.jurisdiction_id NOT IN (SELECT jurisdiction_id FROM jurisdictions)
                    THEN 'NO_JURISDICTION'
                WHEN v.line_id IS NULL THEN 'NO_PRODUCT'
                WHEN v.rates = 0 THEN 'NO_RATE'
                WHEN v.rates = 1 THEN 'ONE_RATE'
                ELSE 'MANY_RATES' END AS line_class
    FROM invoice_lines l
    LEFT JOIN invoices i ON i.transaction_id = l.transaction_id
    LEFT JOIN in_view v ON v.line_id = l.line_id
)
SELECT line_class,
       count(line_id) AS num_lines,
       coalesce(sum(quantity * unit_price), 0)::DECIMAL(18, 2) AS sales,
       coalesce(sum(tax_collected), 0)::DECIMAL(18, 2) AS tax_collected,
       coalesce(sum(copies), 0)::BIGINT AS detail_rows,
       coalesce(sum(shown), 0)::DECIMAL(18, 2) AS detail_sales
FROM unnest([
    'NO_INVOICE', 'NO_CUSTOMER', 'NO_JURISDICTION', 'NO_PRODUCT',
    'NO_RATE', 'ONE_RATE', 'MANY_RATES'
]) classes (line_class)
LEFT JOIN classed USING (line_class)
GROUP BY ALL
