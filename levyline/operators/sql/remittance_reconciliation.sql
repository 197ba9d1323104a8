-- uses: filing_periods
SELECT state_code, yr, mo,
       collected AS tax_collected, remitted AS tax_remitted, unpaid AS difference,
       CASE WHEN return_id IS NULL THEN 'RETURN NOT FILED'
            WHEN abs(unpaid) <= 0.01 THEN 'RECONCILED'
            ELSE if(unpaid > 0, 'UNDER-REMITTED', 'OVER-REMITTED') END AS status
FROM filing_periods JOIN jurisdictions USING (jurisdiction_id)
WHERE has_sales
