-- uses: audited_cells
-- A link has the name of the primary key that it points to.
SELECT table_name, column_name AS rule, value AS key_value, count(*) AS n_rows
FROM audited_cells
ANTI JOIN (FROM audited_cells WHERE is_primary) USING (column_name, value)
WHERE is_link AND value IS NOT NULL
GROUP BY ALL
