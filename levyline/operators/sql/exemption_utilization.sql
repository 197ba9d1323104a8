-- uses: assessed_lines
WITH in_cents AS (
    SELECT customer_type,
           (sum(line_amount) * 100)::HUGEINT AS whole,
           coalesce(sum(line_amount) FILTER (exemption_applied = 1) * 100, 0)::HUGEINT AS part
    FROM assessed_lines
    GROUP BY ALL
)
SELECT customer_type,
       (whole * 0.01)::DECIMAL(18, 2) AS total_sales,
       (part * 0.01)::DECIMAL(18, 2) AS exempt_sales,
       ((2000 * part + whole) // nullif(2 * whole, 0) * 0.1)::DECIMAL(18, 1) AS pct_exempt
FROM in_cents
