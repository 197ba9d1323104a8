-- uses: stored_columns, staged_cells
-- Every cell of the stored and the readable staged rows. Stored rows have no record_id.
WITH stored_rows (table_name, doc) AS (
    SELECT 'jurisdictions', to_json(t) FROM jurisdictions t
    UNION ALL SELECT 'products', to_json(t) FROM products t
    UNION ALL SELECT 'customers', to_json(t) FROM customers t
    UNION ALL SELECT 'tax_rates', to_json(t) FROM tax_rates t
    UNION ALL SELECT 'exemption_certificates', to_json(t) FROM exemption_certificates t
    UNION ALL SELECT 'invoices', to_json(t) FROM invoices t
    UNION ALL SELECT 'invoice_lines', to_json(t) FROM invoice_lines t
    UNION ALL SELECT 'tax_returns', to_json(t) FROM tax_returns t
), cells AS (
    SELECT c.*, r.doc ->> json_keys(r.doc)[1] AS row_key, r.doc ->> c.column_name AS value
    FROM stored_rows r JOIN stored_columns c ON c.table_name = r.table_name
    UNION ALL BY NAME
    SELECT *, max(value) FILTER (is_primary) OVER (PARTITION BY record_id) AS row_key
    FROM staged_cells
)
SELECT *,
       CASE WHEN column_name = 'quantity' THEN try_cast(value AS DOUBLE) <= 0
            WHEN column_name = 'period_month' THEN try_cast(value AS DOUBLE) NOT BETWEEN 1 AND 12
            WHEN column_name IN (
                'nexus_sales_threshold', 'unit_price', 'combined_rate', 'tax_collected'
            ) THEN try_cast(value AS DOUBLE) < 0
       END AS out_of_range
FROM cells
