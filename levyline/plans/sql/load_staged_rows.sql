-- uses: audited_cells, claimed_keys
-- Links run at most two tables deep, so judging every record three times settles them all.
WITH RECURSIVE screened AS (
    SELECT record_id,
           CASE WHEN bool_or(is_required AND value IS NULL) THEN 'NOT_NULL'
                WHEN bool_or(out_of_range) THEN 'CHECK' END AS fault
    FROM audited_cells
    WHERE record_id IS NOT NULL
    GROUP BY record_id
), unstored_links AS (
    SELECT record_id, column_name AS rule, value AS key_value
    FROM audited_cells
    ANTI JOIN (FROM audited_cells WHERE is_primary AND record_id IS NULL) USING (column_name, value)
    WHERE is_link AND record_id IS NOT NULL
), verdicts (attempt, record_id, outcome) AS (
    SELECT 0, record_id, 'PENDING' FROM screened
    UNION ALL (
        WITH orphans AS (
            SELECT record_id FROM unstored_links
            ANTI JOIN (
                FROM claimed_keys JOIN verdicts USING (record_id) WHERE outcome = 'ACCEPTED'
            ) USING (rule, key_value)
        ), linked AS (
            SELECT record_id,
                   coalesce(fault, if(record_id IN (FROM orphans), 'FOREIGN_KEY', NULL)) AS fault
            FROM screened
        ), latecomers AS (
            SELECT record_id FROM claimed_keys LEFT JOIN linked USING (record_id)
            WHERE fault IS NULL
            QUALIFY rank() OVER (
                PARTITION BY table_name, rule, key_value ORDER BY record_id NULLS FIRST
            ) > 1
        )
        SELECT attempt + 1, record_id,
               coalesce(fault, if(record_id IN (FROM latecomers), 'UNIQUE', 'ACCEPTED'))
        FROM linked JOIN verdicts USING (record_id)
        WHERE attempt < 3
    )
)
SELECT DISTINCT record_id, target_table, coalesce(outcome, 'UNREADABLE') AS outcome
FROM staged_rows LEFT JOIN (FROM verdicts WHERE attempt = 3) USING (record_id)
