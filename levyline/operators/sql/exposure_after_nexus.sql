-- uses: exposed_lines, nexus_first_crossing
SELECT state_code, if(txn_date >= nexus_trigger_date, 'AFTER', 'BEFORE') AS phase,
       sum(line_amount)::DECIMAL(18, 2) AS sales,
       sum(tax_collected)::DECIMAL(18, 2) AS tax_collected,
       round(sum(at_risk), 2)::DECIMAL(18, 2) AS exposure
FROM exposed_lines LEFT JOIN nexus_first_crossing USING (state_code)
GROUP BY ALL
