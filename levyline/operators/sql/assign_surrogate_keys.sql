-- uses: audited_cells
SELECT record_id, table_name,
       coalesce(max(row_key::BIGINT) OVER (PARTITION BY table_name), 0)
           + row_number() OVER (PARTITION BY table_name, row_key IS NULL ORDER BY record_id)
           AS assigned_id
FROM audited_cells
WHERE is_primary
QUALIFY row_key IS NULL
