-- uses: assessed_lines
-- DuckDB divides decimals as doubles, so the rates are worked out in whole units of 1e-8.
WITH units AS (
    SELECT state_code,
           (sum(if(chargeable, line_amount, 0)) * 100000000)::HUGEINT AS base,
           (sum(tax_collected) * 100000000)::HUGEINT AS charged,
           (sum(if(chargeable, statutory, 0)) * 100000000)::HUGEINT AS owed
    FROM assessed_lines
    GROUP BY ALL
)
SELECT state_code,
       (base * 0.00000001)::DECIMAL(18, 2) AS taxable_sales,
       (charged * 0.00000001)::DECIMAL(18, 2) AS tax_collected,
       ((20000 * charged + base) // nullif(2 * base, 0) * 0.0001)::DECIMAL(18, 4) AS effective_rate,
       ((20000 * owed + base) // nullif(2 * base, 0) * 0.0001)::DECIMAL(18, 4) AS expected_rate
FROM units
