-- uses: assessed_lines
SELECT customer_id, state_code, customer_name,
       count(DISTINCT transaction_id) AS num_invoices,
       min(txn_date) AS first_sale,
       max(txn_date) AS last_sale,
       sum(tax_collected - expected_tax)::DECIMAL(18, 2) AS refund_due
FROM assessed_lines
WHERE tax_collected > expected_tax
GROUP BY ALL
