-- uses: standing_events
SELECT jurisdiction_id, year(txn_date)::INT AS yr, month(txn_date)::INT AS mo,
       count(*) AS live_lines,
       sum(quantity * unit_price)::DECIMAL(18, 2) AS sales,
       sum(tax_collected)::DECIMAL(18, 2) AS tax_collected
FROM standing_events
WHERE change_type = 'UPSERT'
GROUP BY ALL
