-- uses: merge_certificate_changes
SELECT customer_id, jurisdiction_id,
       count(*) AS on_file,
       count(*) FILTER (is_valid) AS valid_certificates,
       nullif(max(last_day) FILTER (is_valid), 'infinity') AS valid_until
FROM (
    SELECT *, coalesce(expiry_date, 'infinity') AS last_day,
           DATE '2026-06-21' BETWEEN issued_date AND last_day AS is_valid
    FROM merge_certificate_changes
)
GROUP BY ALL
