-- uses: certificates_on_file, billed_invoices
WITH unrenewed AS (
    SELECT certificate_no, customer_name, state_code, days_to_expiry,
           (SELECT coalesce(sum(amount), 0) FROM billed_invoices b
            WHERE (b.customer_id, b.jurisdiction_id) = (e.customer_id, e.jurisdiction_id)
              AND b.exemption_applied = 1
              AND b.txn_date BETWEEN DATE '2025-06-22' AND DATE '2026-06-21'
           )::DECIMAL(18, 2) AS exempt_sales
    FROM certificates_on_file e
    WHERE days_to_expiry BETWEEN 0 AND 180 AND NOT EXISTS (
        FROM exemption_certificates o
        WHERE (o.customer_id, o.jurisdiction_id) = (e.customer_id, e.jurisdiction_id)
          AND e.expiry_date + 1 BETWEEN o.issued_date AND coalesce(o.expiry_date, 'infinity')
    )
)
SELECT *, rank() OVER (ORDER BY exempt_sales DESC) AS priority FROM unrenewed
