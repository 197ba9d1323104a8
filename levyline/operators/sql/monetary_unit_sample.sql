WITH lines AS (
    SELECT line_id, transaction_id,
           (quantity * unit_price)::DECIMAL(18, 2) AS line_amount,
           sum(line_amount) OVER (ORDER BY line_id)::DECIMAL(18, 2) AS cumulative_amount
    FROM invoice_lines
    WHERE line_amount > 0
), points AS (
    SELECT (k::INT - 0.5) * 0.001 * (SELECT sum(line_amount) FROM lines) AS dollar
    FROM generate_series(1, 1000) steps (k)
)
SELECT l.*, count(*)::INT AS hits
FROM lines l
JOIN points p ON p.dollar > l.cumulative_amount - l.line_amount AND p.dollar <= l.cumulative_amount
GROUP BY ALL
