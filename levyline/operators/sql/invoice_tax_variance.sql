-- uses: assessed_lines
SELECT *,
       CASE WHEN line_rounded_tax IS NULL THEN 'RATE_MISSING'
            WHEN tax_collected IN (line_rounded_tax, invoice_rounded_tax) THEN 'OK'
            WHEN tax_collected < invoice_rounded_tax THEN 'UNDER'
            ELSE 'OVER' END AS status
FROM (
    SELECT transaction_id, invoice_no,
           if(count(due) = count(*), sum(expected_tax), NULL)::DECIMAL(18, 2) AS line_rounded_tax,
           if(count(due) = count(*), round(sum(due), 2), NULL)::DECIMAL(18, 2)
               AS invoice_rounded_tax,
           sum(tax_collected)::DECIMAL(18, 2) AS tax_collected
    FROM assessed_lines
    GROUP BY ALL
)
