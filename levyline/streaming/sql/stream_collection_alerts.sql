-- uses: usable_events
SELECT e.event_id, r.rate_id, e.invoice_no, j.state_code,
       if(e.exemption_applied = 1 OR r.is_taxable = 0, 0,
          round((e.quantity * e.unit_price)::DECIMAL(28, 2) * r.combined_rate, 2)
       )::DECIMAL(18, 2) AS expected_tax,
       e.tax_collected,
       (expected_tax - e.tax_collected)::DECIMAL(18, 2) AS variance,
       if(variance > 0, 'UNDER-COLLECTED (liability)', 'OVER-COLLECTED (refund risk)') AS finding
FROM usable_events e
JOIN products p ON p.product_id = e.product_id
JOIN jurisdictions j ON j.jurisdiction_id = e.jurisdiction_id
LEFT JOIN tax_rates r
  ON (r.jurisdiction_id, r.tax_category) = (e.jurisdiction_id, p.tax_category)
 AND e.txn_date BETWEEN r.effective_from AND coalesce(r.effective_to, 'infinity')
WHERE e.change_type = 'UPSERT' AND variance <> 0
