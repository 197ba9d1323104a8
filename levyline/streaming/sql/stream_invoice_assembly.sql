SELECT transaction_id,
       if(invoice_no IS NULL, 'NO_HEADER', if(count(line_id) = 0, 'NO_LINES', 'COMPLETE'))
           AS status,
       invoice_no, jurisdiction_id, txn_date,
       count(line_id) AS line_count,
       coalesce(sum(quantity * unit_price), 0)::DECIMAL(18, 2) AS invoice_amount,
       coalesce(sum(tax_collected), 0)::DECIMAL(18, 2) AS tax_collected
FROM invoices FULL JOIN invoice_lines USING (transaction_id)
GROUP BY transaction_id, invoice_no, jurisdiction_id, txn_date
