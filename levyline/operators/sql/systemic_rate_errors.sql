-- uses: assessed_lines
WITH charged AS (
    SELECT jurisdiction_id, tax_category, strftime(txn_date, '%Y-%m') AS period, billing_error,
           abs(billing_error) > 0.01 AS wrong,
           nullif(line_amount * 100, 0)::HUGEINT AS base,
           (2000 * (tax_collected * 100)::HUGEINT + base) // (2 * base) AS per_mille
    FROM assessed_lines
    WHERE chargeable
), usual AS (
    SELECT jurisdiction_id, tax_category, period, per_mille
    FROM charged
    WHERE wrong AND per_mille IS NOT NULL
    GROUP BY jurisdiction_id, tax_category, period, per_mille
    QUALIFY row_number() OVER (
        PARTITION BY jurisdiction_id, tax_category, period ORDER BY count(*) DESC, per_mille
    ) = 1
)
SELECT jurisdiction_id, tax_category, period,
       count(*) AS chargeable_rows,
       count(*) FILTER (wrong) AS wrong_rows,
       sum(billing_error)::DECIMAL(18, 2) AS net_variance,
       (min(usual.per_mille) * 0.001)::DECIMAL(18, 3) AS usual_wrong_rate
FROM charged
LEFT JOIN usual USING (jurisdiction_id, tax_category, period)
GROUP BY ALL
HAVING wrong_rows >= 3 AND wrong_rows * 10 >= chargeable_rows
