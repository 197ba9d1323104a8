-- uses: certified_invoices, billed_invoices
SELECT i.transaction_id, i.invoice_no, c.customer_type,
       arg_min(e.certificate_no, e.certificate_id) AS certificate_no,
       arg_min(e.exemption_type, e.certificate_id) AS exemption_type,
       coalesce(min(b.amount), 0)::DECIMAL(18, 2) AS invoice_amount
FROM invoices i
JOIN customers c ON c.customer_id = i.customer_id
JOIN certified_invoices e ON e.transaction_id = i.transaction_id
LEFT JOIN billed_invoices b ON b.transaction_id = i.transaction_id
GROUP BY ALL
HAVING NOT bool_or((c.customer_type, e.exemption_type) IN (
    ('RESELLER', 'RESALE'), ('NONPROFIT', 'NONPROFIT'), ('GOVERNMENT', 'GOVERNMENT')
))
