WITH state_invoices AS (
    SELECT j.state_code AS state, i.* FROM invoices i JOIN jurisdictions j USING (jurisdiction_id)
), state_certificates AS (
    SELECT j.state_code AS state, c.*
    FROM exemption_certificates c JOIN jurisdictions j USING (jurisdiction_id)
), state_lines AS (
    SELECT state, l.* FROM invoice_lines l JOIN state_invoices USING (transaction_id)
), packaged (state_code, table_name, key, amount) AS (
    SELECT state_code, 'jurisdictions', jurisdiction_id, nexus_sales_threshold FROM jurisdictions
    UNION ALL
    SELECT state_code, 'tax_rates', rate_id, NULL
    FROM tax_rates JOIN jurisdictions USING (jurisdiction_id)
    UNION ALL
    SELECT state_code, 'tax_returns', return_id, tax_remitted
    FROM tax_returns JOIN jurisdictions USING (jurisdiction_id)
    UNION ALL
    SELECT state, 'exemption_certificates', certificate_id, NULL FROM state_certificates
    UNION ALL
    SELECT state, 'invoices', transaction_id, NULL FROM state_invoices
    UNION ALL
    SELECT state, 'invoice_lines', line_id, tax_collected FROM state_lines
    UNION ALL
    SELECT DISTINCT state, 'products', product_id, p.unit_price
    FROM state_lines JOIN products p USING (product_id)
    UNION ALL
    SELECT state, 'customers', customer_id, NULL
    FROM (SELECT state, customer_id FROM state_invoices
          UNION SELECT state, customer_id FROM state_certificates)
    JOIN customers USING (customer_id)
), datasets (table_name, empty_total) AS (
    VALUES ('jurisdictions', 0), ('products', 0), ('invoice_lines', 0), ('tax_returns', 0),
           ('customers', NULL), ('tax_rates', NULL), ('exemption_certificates', NULL),
           ('invoices', NULL)
)
SELECT state_code,
       table_name,
       count(key) AS row_count,
       min(key) AS min_key,
       max(key) AS max_key,
       coalesce(sum(amount), empty_total)::DECIMAL(18, 2) AS control_total
FROM (SELECT DISTINCT state_code, table_name, empty_total FROM jurisdictions, datasets)
LEFT JOIN packaged USING (state_code, table_name)
GROUP BY state_code, table_name, empty_total
