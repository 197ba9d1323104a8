-- uses: usable_changes
WITH timeline AS (
    (SELECT DISTINCT ON (certificate_id, changed_at) * FROM usable_changes ORDER BY change_id DESC)
    UNION ALL BY NAME
    SELECT *, 'UPSERT' AS change_type FROM exemption_certificates
), alterations AS (
    SELECT *,
           if(change_type = 'DELETE', 'absent', json_array(
               customer_id, jurisdiction_id, exemption_type,
               issued_date, expiry_date, certificate_no
           )::VARCHAR) AS image
    FROM timeline
    QUALIFY image <> lag(image, 1, 'absent')
        OVER (PARTITION BY certificate_id ORDER BY changed_at NULLS FIRST)
)
SELECT certificate_id,
       count(*) FILTER (image <> 'absent') OVER in_time::INT AS version_no,
       customer_id, jurisdiction_id, exemption_type, issued_date, expiry_date, certificate_no,
       changed_at AS valid_from,
       lead(changed_at) OVER in_time AS valid_to
FROM alterations
WINDOW in_time AS (PARTITION BY certificate_id ORDER BY changed_at NULLS FIRST)
QUALIFY image <> 'absent'
