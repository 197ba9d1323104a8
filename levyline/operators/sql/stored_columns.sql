-- The columns of the eight stored tables, with their types and constraints.
SELECT table_name, column_name, data_type, ordinal_position,
       ordinal_position = 1 AS is_primary,
       NOT is_primary AND column_name NOT IN (
           'locality', 'nexus_txn_threshold', 'effective_to', 'expiry_date', 'filed_date'
       ) AS is_required,
       column_name IN ('sku', 'certificate_no', 'invoice_no')
           OR table_name IN ('tax_rates', 'tax_returns') AND column_name IN (
               'jurisdiction_id', 'tax_category', 'effective_from', 'period_year', 'period_month'
           ) AS in_second_key,
       CASE WHEN column_name = 'nexus_sales_threshold' THEN '100000'
            WHEN column_name = 'is_taxable' THEN '1'
            WHEN column_name IN ('exemption_applied', 'tax_collected', 'tax_remitted') THEN '0'
       END AS default_value,
       NOT is_primary AND ends_with(column_name, '_id') AS is_link
FROM information_schema.columns
WHERE table_name IN (
    'jurisdictions', 'products', 'customers', 'tax_rates', 'exemption_certificates', 'invoices',
    'invoice_lines', 'tax_returns'
)
