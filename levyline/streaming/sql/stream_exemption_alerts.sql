-- uses: certified_invoices
SELECT customer_id, jurisdiction_id,
       count(*) AS uncovered_invoices,
       min(txn_date) AS first_sale,
       max(txn_date) AS last_sale,
       first(invoice_no ORDER BY txn_date, transaction_id) AS first_invoice_no
FROM invoices ANTI JOIN certified_invoices USING (transaction_id)
WHERE exemption_applied = 1
GROUP BY ALL
