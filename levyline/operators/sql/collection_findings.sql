-- uses: assessed_lines
SELECT invoice_no, state_code, sku, line_amount, expected_tax, tax_collected,
       billing_error AS variance,
       if(billing_error > 0, 'UNDER-COLLECTED (liability)', 'OVER-COLLECTED (refund risk)')
           AS finding
FROM assessed_lines
WHERE billing_error <> 0
