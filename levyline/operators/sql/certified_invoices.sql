-- Each exempt invoice with each certificate that was valid for it.
SELECT i.transaction_id, e.*
FROM invoices i
JOIN exemption_certificates e USING (customer_id, jurisdiction_id)
WHERE i.exemption_applied = 1
  AND i.txn_date BETWEEN e.issued_date AND coalesce(e.expiry_date, 'infinity')
