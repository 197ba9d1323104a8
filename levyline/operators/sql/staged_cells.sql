-- uses: stored_columns
-- One row per readable staged record and column of its table, with the value as text.
WITH objects AS (
    SELECT DISTINCT record_id, received_at, target_table AS table_name,
           if(json_valid(payload), payload, NULL) AS doc
    FROM staged_rows
    WHERE json_type(doc) = 'OBJECT'
), members AS (
    SELECT *, json_type(doc, '$.' || column_name) AS kind, doc ->> ('$.' || column_name) AS stated
    FROM objects JOIN stored_columns USING (table_name)
)
SELECT * EXCLUDE (doc, kind, stated),
       kind IS NULL AS omitted,
       if(omitted, default_value, stated) AS value
FROM members
QUALIFY bool_and(CASE
    WHEN kind IS NULL OR kind = 'NULL' THEN true
    WHEN data_type = 'VARCHAR' THEN kind = 'VARCHAR'
    WHEN data_type = 'DATE'
        THEN regexp_full_match(stated, '\d{4}-\d\d-\d\d') AND try_cast(stated AS DATE) IS NOT NULL
    WHEN kind NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN false
    WHEN data_type = 'BIGINT' THEN kind <> 'DOUBLE' AND try_cast(stated AS BIGINT) IS NOT NULL
    WHEN data_type = 'INTEGER' THEN kind <> 'DOUBLE' AND try_cast(stated AS INTEGER) IS NOT NULL
    WHEN data_type = 'DECIMAL(9,6)' THEN try_cast(stated AS DECIMAL(9, 6)) IS NOT NULL
    WHEN data_type = 'DECIMAL(12,2)' THEN try_cast(stated AS DECIMAL(12, 2)) IS NOT NULL
    ELSE try_cast(stated AS DECIMAL(18, 2)) IS NOT NULL
END) OVER (PARTITION BY record_id)
