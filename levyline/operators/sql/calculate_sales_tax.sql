WITH sales AS (
    SELECT DISTINCT * FROM billing_feed WHERE change_type = 'UPSERT'
), facts AS (
    SELECT s.*,
           p.product_id IS NOT NULL
               AND s.customer_id IN (SELECT customer_id FROM customers)
               AND s.jurisdiction_id IN (SELECT jurisdiction_id FROM jurisdictions) AS known,
           (SELECT c.certificate_id FROM exemption_certificates c
            WHERE c.customer_id = s.customer_id AND c.jurisdiction_id = s.jurisdiction_id
              AND s.txn_date BETWEEN c.issued_date AND coalesce(c.expiry_date, s.txn_date)
            ORDER BY c.issued_date DESC, c.certificate_id DESC LIMIT 1) AS certificate,
           (SELECT list(DISTINCT {'taxable': r.is_taxable, 'rate': r.combined_rate}) FROM tax_rates r
            WHERE r.jurisdiction_id = s.jurisdiction_id AND r.tax_category = p.tax_category
              AND s.txn_date BETWEEN r.effective_from AND coalesce(r.effective_to, s.txn_date)) AS terms
    FROM sales s
    LEFT JOIN products p ON p.product_id = s.product_id
), decided AS (
    SELECT *,
           CASE WHEN customer_id IS NULL OR jurisdiction_id IS NULL OR product_id IS NULL
                     OR txn_date IS NULL OR coalesce(quantity, 0) < 1 OR coalesce(unit_price, -1) < 0
                THEN 'INVALID'
                WHEN NOT known THEN 'UNKNOWN_ID'
                WHEN certificate IS NOT NULL THEN 'EXEMPT'
                WHEN terms IS NULL THEN 'NO_RATE'
                WHEN len(terms) > 1 THEN 'RATE_CONFLICT'
                WHEN terms[1].taxable = 0 THEN 'NOT_TAXABLE'
                ELSE 'TAXED' END AS basis
    FROM facts
)
SELECT event_id,
       basis,
       CASE WHEN basis = 'EXEMPT' THEN certificate END AS certificate_id,
       (CASE WHEN basis = 'TAXED' THEN terms[1].rate
             WHEN basis IN ('EXEMPT', 'NOT_TAXABLE') THEN 0 END)::DECIMAL(9, 6) AS applied_rate,
       round(quantity * unit_price::DECIMAL(20, 2) * applied_rate, 2)::DECIMAL(18, 2) AS tax_to_charge
FROM decided
