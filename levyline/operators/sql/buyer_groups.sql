WITH RECURSIVE spelled AS (
    SELECT customer_id, 'name in ' || state_code AS kind, customer_name AS text FROM customers
    UNION ALL
    SELECT customer_id, 'certificate', certificate_no
    FROM exemption_certificates SEMI JOIN customers USING (customer_id)
), traits AS (
    SELECT customer_id, kind,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ -.,', 'abcdefghijklmnopqrstuvwxyz') AS form
    FROM spelled
    WHERE form <> ''
), links AS (
    SELECT DISTINCT a.customer_id AS source, b.customer_id AS target
    FROM traits a JOIN traits b USING (kind, form)
), reached (origin, customer_id) AS (
    SELECT customer_id, customer_id FROM customers
    WHERE customer_id NOT IN (SELECT source FROM links WHERE target < source)
    UNION
    SELECT r.origin, l.target FROM reached r JOIN links l ON l.source = r.customer_id
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY ALL)
