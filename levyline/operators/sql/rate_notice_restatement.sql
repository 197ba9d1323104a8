-- uses: placed_lines, assessed_lines, merge_rate_notices
WITH both_ways AS (
    SELECT false AS restated, state_code, txn_date, rate_id, due FROM assessed_lines
    UNION ALL
    SELECT true, s.state_code, s.txn_date, r.rate_id,
           if(s.exemption_applied = 1 OR r.is_taxable = 0, 0,
              s.line_amount::DECIMAL(28, 2) * r.combined_rate)
    FROM placed_lines s
    LEFT JOIN merge_rate_notices r
      ON (r.jurisdiction_id, r.tax_category) = (s.jurisdiction_id, s.tax_category)
     AND s.txn_date BETWEEN r.effective_from AND coalesce(r.effective_to, 'infinity')
)
SELECT state_code, strftime(txn_date, '%Y-%m') AS period,
       round(coalesce(sum(due) FILTER (NOT restated), 0), 2)::DECIMAL(18, 2) AS due_before,
       round(coalesce(sum(due) FILTER (restated), 0), 2)::DECIMAL(18, 2) AS due_after,
       (due_after - due_before)::DECIMAL(18, 2) AS due_change,
       count(*) FILTER (rate_id IS NULL AND NOT restated) AS unrated_before,
       count(*) FILTER (rate_id IS NULL AND restated) AS unrated_after
FROM both_ways
GROUP BY state_code, period
