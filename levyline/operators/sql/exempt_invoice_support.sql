WITH options AS (
    SELECT i.transaction_id, i.invoice_no, e.certificate_id, e.issued_date,
           CASE WHEN e.certificate_id IS NULL THEN 'NO_CERTIFICATE'
                WHEN e.issued_date > i.txn_date THEN 'ISSUED_LATER'
                WHEN e.expiry_date < i.txn_date THEN 'EXPIRED'
                ELSE 'COVERED' END AS status,
           CASE status WHEN 'COVERED' THEN 0
                       WHEN 'EXPIRED' THEN i.txn_date - e.expiry_date
                       ELSE e.issued_date - i.txn_date END::INT AS days_outside
    FROM invoices i LEFT JOIN exemption_certificates e USING (customer_id, jurisdiction_id)
    WHERE i.exemption_applied = 1
)
SELECT transaction_id, invoice_no, status, certificate_id, days_outside
FROM options
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY list_position(['COVERED', 'EXPIRED', 'ISSUED_LATER'], status),
             days_outside,
             if(status = 'COVERED', issued_date, NULL) DESC,
             certificate_id DESC
) = 1
