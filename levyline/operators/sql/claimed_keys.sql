-- uses: audited_cells
-- The complete primary and second keys of every stored and readable staged row.
SELECT table_name, record_id,
       string_agg(column_name, ',' ORDER BY ordinal_position) AS rule,
       string_agg(value, '|' ORDER BY ordinal_position) AS key_value
FROM audited_cells
WHERE is_primary OR in_second_key
GROUP BY table_name, record_id, row_key, is_primary
HAVING count(value) = count(*)
