-- Invoices that have lines, with the sums over them.
SELECT i.*, l.amount, l.tax
FROM invoices i
JOIN (
    SELECT transaction_id,
           sum(quantity * unit_price)::DECIMAL(18, 2) AS amount,
           sum(tax_collected)::DECIMAL(18, 2) AS tax
    FROM invoice_lines
    GROUP BY transaction_id
) l USING (transaction_id)
