-- uses: shipped_invoices
WITH exempt AS (
    SELECT i.*, c.customer_name, c.customer_type
    FROM shipped_invoices i JOIN customers c USING (customer_id)
    WHERE i.exemption_applied = 1
), issued AS (
    SELECT transaction_id, certificate_no, expiry_date, expiry_date < txn_date AS lapsed
    FROM exempt JOIN exemption_certificates USING (customer_id, jurisdiction_id)
    WHERE issued_date <= txn_date
), doubts AS (
    SELECT transaction_id, certificate_no, expiry_date, 'CERTIFICATE EXPIRED' AS risk_flag
    FROM issued WHERE lapsed
    UNION ALL
    SELECT transaction_id, NULL, NULL, 'NO CERTIFICATE ON FILE'
    FROM exempt ANTI JOIN issued USING (transaction_id)
)
SELECT invoice_no, customer_name, customer_type, state_code, txn_date, certificate_no,
       expiry_date, risk_flag, amount AS exempt_sales_at_risk
FROM exempt JOIN doubts USING (transaction_id)
