-- Lines whose invoice and product exist, whatever else is missing.
SELECT i.jurisdiction_id, p.tax_category, i.txn_date, l.quantity * l.unit_price AS amount
FROM invoice_lines l
JOIN invoices i USING (transaction_id)
JOIN products p USING (product_id)
