WITH spans AS (
    SELECT customer_id, jurisdiction_id, issued_date AS first_day,
           coalesce(expiry_date, 'infinity') AS last_day
    FROM exemption_certificates
    WHERE first_day <= last_day
), run_starts AS (
    SELECT DISTINCT customer_id, jurisdiction_id, first_day AS covered_from
    FROM spans s
    WHERE NOT EXISTS (
        FROM spans o
        WHERE (o.customer_id, o.jurisdiction_id) = (s.customer_id, s.jurisdiction_id)
          AND s.first_day - 1 BETWEEN o.first_day AND o.last_day
    )
), runs AS (
    SELECT r.*, nullif(max(s.last_day), 'infinity') AS covered_to, count(*) AS num_certificates
    FROM spans s
    ASOF JOIN run_starts r
      ON r.customer_id = s.customer_id
     AND r.jurisdiction_id = s.jurisdiction_id
     AND r.covered_from <= s.first_day
    GROUP BY ALL
)
SELECT *,
       (covered_from - 1 - lag(covered_to) OVER (
           PARTITION BY customer_id, jurisdiction_id ORDER BY covered_from
       ))::INT AS lapse_days
FROM runs
