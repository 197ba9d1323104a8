-- uses: exposed_lines, merge_certificate_changes
WITH tested AS (
    SELECT state_code, statutory, unsupported AS was_open, NOT EXISTS (
        FROM merge_certificate_changes e
        WHERE (e.customer_id, e.jurisdiction_id) = (x.customer_id, x.jurisdiction_id)
          AND x.txn_date BETWEEN e.issued_date AND coalesce(e.expiry_date, 'infinity')
    ) AS now_open
    FROM exposed_lines x
    WHERE exemption_applied = 1 AND is_taxable = 1
)
SELECT state_code,
       round(sum(if(was_open, statutory, 0)), 2)::DECIMAL(18, 2) AS exposure_before,
       round(sum(if(now_open, statutory, 0)), 2)::DECIMAL(18, 2) AS exposure_after,
       round(sum(if(was_open > now_open, statutory, 0)), 2)::DECIMAL(18, 2) AS cured,
       round(sum(if(was_open < now_open, statutory, 0)), 2)::DECIMAL(18, 2) AS added
FROM tested
GROUP BY ALL
