SELECT state_code,
       min(nexus_sales_threshold) AS sales_limit,
       min(nexus_txn_threshold) AS count_limit
FROM jurisdictions
GROUP BY state_code
