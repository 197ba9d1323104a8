WITH ledger AS (
    SELECT transaction_id, invoice_no, customer_id, jurisdiction_id, txn_date, exemption_applied,
           line_id, product_id, quantity, unit_price, tax_collected
    FROM invoices
    FULL JOIN invoice_lines USING (transaction_id)
), largest AS (
    FROM ledger
    WHERE line_id IS NOT NULL AND invoice_no IS NOT NULL
    ORDER BY quantity * unit_price::DECIMAL(20, 2) DESC, line_id
    LIMIT 1
)
SELECT 'INVOICE' AS lookup, l.* FROM ledger l JOIN largest s ON s.transaction_id = l.transaction_id
UNION ALL
SELECT 'CUSTOMER', l.* FROM ledger l JOIN largest s ON s.customer_id = l.customer_id
UNION ALL
SELECT 'PRODUCT', l.* FROM ledger l JOIN largest s ON s.product_id = l.product_id
UNION ALL
SELECT 'JURISDICTION', l.*
FROM ledger l
JOIN largest s
  ON s.jurisdiction_id = l.jurisdiction_id AND last_day(s.txn_date) = last_day(l.txn_date)
