-- uses: staged_cells
SELECT record_id, table_name, column_name,
       try_cast(value AS DECIMAL(18, 2)) AS final_value, omitted AS was_defaulted
FROM staged_cells
WHERE default_value IS NOT NULL
