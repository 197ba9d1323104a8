-- uses: certificates_on_file
SELECT e.customer_name, e.state_code, e.certificate_no, e.expiry_date,
       (count(*) FILTER (i.exemption_applied = 1 AND i.txn_date > e.expiry_date) > 0)::INT
           AS used_after_expiry
FROM certificates_on_file e LEFT JOIN invoices i USING (customer_id, jurisdiction_id)
WHERE e.days_to_expiry < 0
GROUP BY ALL
