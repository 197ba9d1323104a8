-- uses: exposed_lines
SELECT rank() OVER (ORDER BY sum(at_risk) DESC) AS risk_rank,
       customer_name,
       round(sum(at_risk), 2)::DECIMAL(18, 2) AS total_exposure
FROM exposed_lines
GROUP BY customer_name
HAVING sum(at_risk) > 0
