-- uses: categorized_sales
WITH spans AS (
    SELECT jurisdiction_id, tax_category, effective_from AS first_day,
           coalesce(effective_to, DATE '9999-12-31') AS last_day
    FROM tax_rates
    WHERE first_day <= last_day
), gaps AS (
    SELECT DISTINCT jurisdiction_id, tax_category, last_day + 1 AS gap_from,
           (SELECT min(n.first_day) - 1 FROM spans n
            WHERE (n.jurisdiction_id, n.tax_category) = (r.jurisdiction_id, r.tax_category)
              AND n.first_day > r.last_day) AS gap_to
    FROM spans r
    WHERE last_day < DATE '9999-12-31' AND NOT EXISTS (
        FROM spans o
        WHERE (o.jurisdiction_id, o.tax_category) = (r.jurisdiction_id, r.tax_category)
          AND r.last_day + 1 BETWEEN o.first_day AND o.last_day
    )
)
SELECT g.*,
       count(s.amount) AS affected_lines,
       coalesce(sum(s.amount), 0)::DECIMAL(18, 2) AS affected_sales
FROM gaps g
LEFT JOIN categorized_sales s
  ON (s.jurisdiction_id, s.tax_category) = (g.jurisdiction_id, g.tax_category)
 AND s.txn_date BETWEEN g.gap_from AND coalesce(g.gap_to, 'infinity')
GROUP BY ALL
