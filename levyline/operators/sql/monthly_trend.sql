-- uses: billed_invoices
WITH months AS (
    SELECT strftime(txn_date, '%Y-%m') AS period,
           sum(amount)::DECIMAL(18, 2) AS sales,
           sum(tax)::DECIMAL(18, 2) AS tax_collected
    FROM billed_invoices
    GROUP BY ALL
), steps AS (
    SELECT m.*, earlier.sales AS prior_month_sales,
           ((m.sales - earlier.sales) * 100)::HUGEINT AS gain,
           nullif((earlier.sales * 100)::HUGEINT, 0) AS base
    FROM months m ASOF LEFT JOIN months earlier ON m.period > earlier.period
)
SELECT * EXCLUDE (gain, base),
       (sign(gain) * ((2000 * abs(gain) + base) // (2 * base)) * 0.1)::DECIMAL(18, 1)
           AS mom_growth_pct
FROM steps
