-- uses: assessed_lines
SELECT invoice_no, state_code, txn_date, tax_category, line_amount,
       combined_rate AS rate_in_effect,
       round(statutory, 2)::DECIMAL(18, 2) AS expected_tax,
       tax_collected,
       round(statutory - tax_collected, 2)::DECIMAL(18, 2) AS shortfall
FROM assessed_lines
WHERE (state_code, tax_category, exemption_applied) = ('CA', 'TPP', 0)
