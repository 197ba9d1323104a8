-- uses: placed_lines
-- The line detail with every tax rule worked out.
SELECT s.*, r.rate_id, r.effective_from, r.is_taxable, r.combined_rate,
       s.line_amount::DECIMAL(28, 2) * r.combined_rate AS statutory,
       if(s.exemption_applied = 1 OR r.is_taxable = 0, 0, statutory) AS due,
       round(due, 2)::DECIMAL(18, 2) AS expected_tax,
       (expected_tax - s.tax_collected)::DECIMAL(18, 2) AS billing_error,
       coalesce(s.exemption_applied = 0 AND r.is_taxable = 1, false) AS chargeable
FROM placed_lines s
LEFT JOIN tax_rates r
  ON (r.jurisdiction_id, r.tax_category) = (s.jurisdiction_id, s.tax_category)
 AND s.txn_date BETWEEN r.effective_from AND coalesce(r.effective_to, 'infinity')
