-- uses: audited_cells
SELECT table_name, column_name AS rule, coalesce(row_key, '(none)') AS key_value, count(*) AS n_rows
FROM audited_cells
WHERE is_required AND value IS NULL
GROUP BY ALL
