-- uses: usable_events, standing_events
WITH lines AS (
    SELECT *, 'KEPT' AS origin FROM invoice_lines ANTI JOIN standing_events USING (line_id)
    UNION ALL
    SELECT line_id, transaction_id, product_id, quantity, unit_price, tax_collected,
           if(line_id IN (SELECT line_id FROM invoice_lines), 'UPDATED', 'INSERTED')
    FROM standing_events
    WHERE change_type = 'UPSERT'
), headers AS (
    SELECT DISTINCT ON (transaction_id) *
    FROM (FROM invoices UNION ALL BY NAME FROM usable_events WHERE change_type = 'UPSERT')
    ORDER BY posted_at DESC NULLS LAST, event_id DESC
)
SELECT l.* EXCLUDE (origin), h.jurisdiction_id, h.txn_date, h.exemption_applied, l.origin
FROM lines l LEFT JOIN headers h USING (transaction_id)
