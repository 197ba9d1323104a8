-- uses: staged_cells
WITH submitted AS (
    SELECT record_id, received_at,
           max(value) FILTER (column_name = 'jurisdiction_id')::BIGINT AS jurisdiction_id,
           max(value) FILTER (column_name = 'period_year')::INT AS period_year,
           max(value) FILTER (column_name = 'period_month')::INT AS period_month,
           max(value) FILTER (column_name = 'tax_remitted')::DECIMAL(18, 2) AS amount,
           max(value) FILTER (column_name = 'filed_date')::DATE AS filed
    FROM staged_cells
    WHERE table_name = 'tax_returns'
    GROUP BY ALL
), latest AS (
    SELECT *, count(*) OVER period AS versions
    FROM submitted SEMI JOIN jurisdictions USING (jurisdiction_id)
    WHERE period_year IS NOT NULL AND amount IS NOT NULL AND period_month BETWEEN 1 AND 12
    WINDOW period AS (PARTITION BY jurisdiction_id, period_year, period_month)
    QUALIFY row_number() OVER (period ORDER BY received_at DESC, record_id DESC) = 1
)
SELECT jurisdiction_id, period_year, period_month,
       coalesce(
           r.return_id,
           (SELECT coalesce(max(return_id), 0) FROM tax_returns) + row_number() OVER (
               PARTITION BY r.return_id IS NULL ORDER BY jurisdiction_id, period_year, period_month
           )
       ) AS return_id,
       coalesce(l.amount, r.tax_remitted) AS tax_remitted,
       if(l.versions IS NULL, r.filed_date, l.filed) AS filed_date,
       r.tax_remitted AS previous_remitted,
       coalesce(l.versions, 0) AS submissions
FROM tax_returns r FULL JOIN latest l USING (jurisdiction_id, period_year, period_month)
