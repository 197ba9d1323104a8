-- uses: stored_columns, audited_cells
WITH stored AS (
    FROM audited_cells WHERE record_id IS NULL
), tested AS (
    SELECT c.*, c.out_of_range OR c.is_link AND parent.value IS NULL AS flagged
    FROM stored c
    LEFT JOIN (FROM stored WHERE is_primary) parent
      ON parent.column_name = c.column_name AND parent.value = c.value
), controls (table_name, control_column) AS (
    VALUES ('jurisdictions', 'nexus_sales_threshold'), ('products', 'unit_price'),
           ('invoice_lines', 'tax_collected'), ('tax_returns', 'tax_remitted')
)
SELECT table_name,
       count(DISTINCT row_key) AS row_count,
       min(row_key::BIGINT) AS min_key,
       max(row_key::BIGINT) AS max_key,
       count(column_name) - count(value) AS null_cells,
       count(DISTINCT row_key) FILTER (flagged) AS flagged_rows,
       sum(CASE WHEN column_name = control_column THEN try_cast(value AS DECIMAL(18, 2))
                WHEN control_column IS NOT NULL THEN 0 END)::DECIMAL(18, 2) AS control_total
FROM (SELECT DISTINCT table_name FROM stored_columns)
LEFT JOIN controls USING (table_name)
LEFT JOIN tested USING (table_name)
GROUP BY ALL
