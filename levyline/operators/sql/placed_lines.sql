-- Lines whose invoice, customer, jurisdiction and product all exist.
SELECT i.*, l.* EXCLUDE (transaction_id),
       c.customer_name, c.customer_type, c.state_code AS home_state,
       j.state_code, p.sku, p.tax_category,
       (l.quantity * l.unit_price)::DECIMAL(18, 2) AS line_amount
FROM invoice_lines l
JOIN invoices i USING (transaction_id)
JOIN products p USING (product_id)
JOIN customers c USING (customer_id)
JOIN jurisdictions j USING (jurisdiction_id)
