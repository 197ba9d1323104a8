-- uses: assessed_lines
SELECT invoice_no, state_code, sku, tax_category, txn_date
FROM assessed_lines
WHERE rate_id IS NULL
