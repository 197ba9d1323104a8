-- uses: assessed_lines
SELECT invoice_no, state_code, sku, tax_category, line_amount, exemption_applied, expected_tax,
       tax_collected, round(due - tax_collected, 2)::DECIMAL(18, 2) AS variance
FROM assessed_lines
