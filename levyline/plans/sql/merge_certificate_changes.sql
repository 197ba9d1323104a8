-- uses: usable_changes
SELECT *, 'KEPT' AS origin
FROM exemption_certificates ANTI JOIN usable_changes USING (certificate_id)
UNION ALL
SELECT * EXCLUDE (change_id, changed_at, change_type),
       if(certificate_id IN (SELECT certificate_id FROM exemption_certificates),
          'UPDATED', 'INSERTED')
FROM (
    SELECT DISTINCT ON (certificate_id) * FROM usable_changes
    ORDER BY changed_at DESC, change_id DESC
)
WHERE change_type = 'UPSERT'
