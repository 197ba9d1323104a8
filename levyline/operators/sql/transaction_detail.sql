-- uses: assessed_lines
SELECT transaction_id, invoice_no, txn_date, exemption_applied, customer_id, customer_name,
       customer_type, jurisdiction_id, state_code, product_id, sku, tax_category, line_id,
       quantity, unit_price, line_amount, tax_collected, is_taxable, combined_rate
FROM assessed_lines
