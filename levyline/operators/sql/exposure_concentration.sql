-- uses: exposed_lines
SELECT *,
       row_number() OVER chase AS chase_order,
       sum(exposure) OVER chase::DECIMAL(18, 2) AS cumulative_exposure,
       (cumulative_exposure - exposure) * 5 < sum(exposure) OVER () * 4 AS in_top_80
FROM (
    SELECT customer_id, round(sum(at_risk), 2)::DECIMAL(18, 2) AS exposure
    FROM exposed_lines
    GROUP BY ALL
)
WHERE exposure > 0
WINDOW chase AS (ORDER BY exposure DESC, customer_id)
