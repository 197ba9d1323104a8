-- uses: exposed_lines, buyer_groups
WITH exposed AS (
    SELECT g.*, x.statutory, EXISTS (
        FROM exemption_certificates e JOIN buyer_groups sister USING (customer_id)
        WHERE sister.group_id = g.group_id
          AND e.customer_id <> x.customer_id
          AND e.jurisdiction_id = x.jurisdiction_id
          AND x.txn_date BETWEEN e.issued_date AND coalesce(e.expiry_date, 'infinity')
    ) AS curable
    FROM exposed_lines x JOIN buyer_groups g ON g.customer_id = x.customer_id
    WHERE x.unsupported
)
SELECT group_id, group_size,
       count(DISTINCT customer_id) AS exposed_accounts,
       round(sum(statutory), 2)::DECIMAL(18, 2) AS exposure,
       round(sum(if(curable, statutory, 0)), 2)::DECIMAL(18, 2) AS curable_exposure
FROM exposed
GROUP BY ALL
