-- uses: billed_invoices
-- Each jurisdiction and month that has sales, a return or both.
SELECT jurisdiction_id, yr, mo, return_id, filed_date,
       s.tax IS NOT NULL AS has_sales,
       coalesce(s.tax, 0)::DECIMAL(18, 2) AS collected,
       coalesce(r.tax_remitted, 0)::DECIMAL(18, 2) AS remitted,
       (collected - remitted)::DECIMAL(18, 2) AS unpaid
FROM (
    SELECT jurisdiction_id, year(txn_date)::INT AS yr, month(txn_date)::INT AS mo, sum(tax) AS tax
    FROM billed_invoices
    GROUP BY ALL
) s
FULL JOIN (SELECT *, period_year AS yr, period_month AS mo FROM tax_returns) r
    USING (jurisdiction_id, yr, mo)
