-- uses: billed_invoices, merge_billing_feed
WITH both_ways AS (
    SELECT false AS merged, jurisdiction_id, txn_date, amount, tax FROM billed_invoices
    UNION ALL
    SELECT true, jurisdiction_id, txn_date, quantity * unit_price, tax_collected
    FROM merge_billing_feed
    WHERE txn_date IS NOT NULL
), periods AS (
    SELECT jurisdiction_id, year(txn_date)::INT AS yr, month(txn_date)::INT AS mo,
           sum(if(merged, 0, amount))::DECIMAL(18, 2) AS sales_before,
           sum(if(merged, 0, tax))::DECIMAL(18, 2) AS tax_before,
           sum(if(merged, amount, 0))::DECIMAL(18, 2) AS sales_after,
           sum(if(merged, tax, 0))::DECIMAL(18, 2) AS tax_after
    FROM both_ways
    GROUP BY ALL
)
SELECT *, tax_after <> tax_before AND EXISTS (
    FROM tax_returns r
    WHERE (r.jurisdiction_id, r.period_year, r.period_month) = (p.jurisdiction_id, p.yr, p.mo)
      AND r.filed_date IS NOT NULL
) AS needs_amendment
FROM periods p
