-- Certificates of known customers and jurisdictions, as seen on the default as-of date.
SELECT e.*, c.customer_name, j.state_code,
       (e.expiry_date - DATE '2026-06-21')::INT AS days_to_expiry
FROM exemption_certificates e
JOIN customers c USING (customer_id)
JOIN jurisdictions j USING (jurisdiction_id)
