-- uses: claimed_keys
SELECT table_name, rule, key_value, count(*) AS n_rows
FROM claimed_keys
GROUP BY ALL
HAVING n_rows > 1
