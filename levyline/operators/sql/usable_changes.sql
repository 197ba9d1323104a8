SELECT DISTINCT *
FROM certificate_changes
WHERE certificate_id IS NOT NULL AND (
    change_type = 'DELETE'
    OR change_type = 'UPSERT' AND customer_id IS NOT NULL AND jurisdiction_id IS NOT NULL
       AND exemption_type IS NOT NULL AND issued_date IS NOT NULL AND certificate_no IS NOT NULL
)
