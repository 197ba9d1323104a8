-- uses: filing_periods
WITH dated AS (
    SELECT *, filed_date - try(make_date(yr + mo // 12, mo % 12 + 1, 20)) AS past_due
    FROM filing_periods JOIN jurisdictions USING (jurisdiction_id)
    WHERE has_sales OR (yr BETWEEN 1 AND 9998 AND mo BETWEEN 1 AND 12)
)
SELECT jurisdiction_id, yr, mo, state_code, has_sales,
       collected AS tax_collected, remitted AS tax_remitted, unpaid AS difference,
       CASE WHEN return_id IS NULL THEN 'NO_RETURN'
            WHEN filed_date IS NULL THEN 'NOT_FILED'
            ELSE if(past_due > 0, 'LATE', 'ON_TIME') END AS filing_status,
       CASE filing_status WHEN 'LATE' THEN past_due WHEN 'ON_TIME' THEN 0 END::INT AS days_late
FROM dated
