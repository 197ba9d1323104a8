SELECT series,
       number + 1 AS first_missing,
       lead(number) OVER (PARTITION BY series ORDER BY number) - 1 AS last_missing,
       last_missing - first_missing + 1 AS missing_count
FROM (
    SELECT DISTINCT split_part(invoice_no, '-', 1) AS series,
           split_part(invoice_no, '-', 2)::BIGINT AS number
    FROM invoices
    WHERE regexp_full_match(invoice_no, '[A-Z]+-[0-9]{1,18}')
)
QUALIFY missing_count > 0
