-- uses: assessed_lines, certified_invoices
SELECT *,
       coalesce(exemption_applied = 1 AND is_taxable = 1 AND NOT covered, false) AS unsupported,
       if(unsupported, statutory, 0) AS unsupported_tax,
       if(chargeable AND statutory > tax_collected, statutory - tax_collected, 0) AS undercharge,
       unsupported_tax + undercharge AS at_risk
FROM (
    SELECT *, transaction_id IN (SELECT transaction_id FROM certified_invoices) AS covered
    FROM assessed_lines
)
