-- uses: certificates_on_file
SELECT customer_name, state_code, exemption_type, certificate_no, expiry_date, days_to_expiry
FROM certificates_on_file
WHERE days_to_expiry BETWEEN 0 AND 180
