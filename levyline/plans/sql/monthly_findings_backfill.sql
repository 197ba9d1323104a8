-- uses: assessed_lines
SELECT strftime(txn_date, '%Y-%m') AS period,
       count(*) FILTER (billing_error > 0) AS under_rows,
       count(*) FILTER (billing_error < 0) AS over_rows,
       sum(greatest(billing_error, 0))::DECIMAL(18, 2) AS under_amount,
       sum(greatest(-billing_error, 0))::DECIMAL(18, 2) AS over_amount
FROM assessed_lines
WHERE billing_error <> 0
GROUP BY ALL
