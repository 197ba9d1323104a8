-- uses: categorized_sales
WITH pairs AS (
    SELECT a.rate_id AS first_rate_id, b.rate_id AS second_rate_id, jurisdiction_id, tax_category,
           b.effective_from AS overlap_from,
           least(a.effective_to, b.effective_to) AS overlap_to
    FROM tax_rates a JOIN tax_rates b USING (jurisdiction_id, tax_category)
    WHERE a.effective_from < b.effective_from AND overlap_from <= coalesce(overlap_to, 'infinity')
)
SELECT p.*,
       count(s.amount) AS affected_lines,
       coalesce(sum(s.amount), 0)::DECIMAL(18, 2) AS affected_sales
FROM pairs p
LEFT JOIN categorized_sales s
  ON (s.jurisdiction_id, s.tax_category) = (p.jurisdiction_id, p.tax_category)
 AND s.txn_date BETWEEN p.overlap_from AND coalesce(p.overlap_to, 'infinity')
GROUP BY ALL
