-- uses: billed_invoices
SELECT transaction_id, invoice_no,
       min(transaction_id) OVER (PARTITION BY customer_id, jurisdiction_id, txn_date, items)
           AS original_transaction_id,
       amount AS invoice_amount, tax AS tax_collected
FROM billed_invoices
JOIN (
    SELECT transaction_id, list_sort(list((product_id, quantity, unit_price))) AS items
    FROM invoice_lines
    GROUP BY ALL
) USING (transaction_id)
QUALIFY transaction_id > original_transaction_id
