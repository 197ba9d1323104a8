-- uses: assessed_lines
SELECT a.line_id, a.rate_id, earlier.rate_id AS previous_rate_id, a.invoice_no, a.state_code,
       (a.txn_date - a.effective_from)::INT AS days_since_change,
       a.expected_tax, a.tax_collected, a.billing_error AS shortfall
FROM assessed_lines a
ASOF JOIN tax_rates earlier
  ON earlier.jurisdiction_id = a.jurisdiction_id
 AND earlier.tax_category = a.tax_category
 AND earlier.effective_from < a.effective_from
WHERE a.exemption_applied = 0
  AND a.billing_error <> 0
  AND a.tax_collected = if(earlier.is_taxable = 0, 0,
                           round(a.line_amount::DECIMAL(28, 2) * earlier.combined_rate, 2))
