-- uses: usable_events
SELECT state_code, date_trunc('hour', posted_at) AS hour_start,
       count(*) FILTER (change_type = 'UPSERT') AS upserts,
       count(*) FILTER (change_type = 'VOID') AS voids,
       sum(if(change_type = 'UPSERT', quantity * unit_price, 0))::DECIMAL(18, 2) AS posted_sales,
       sum(if(change_type = 'UPSERT', tax_collected, 0))::DECIMAL(18, 2) AS posted_tax
FROM usable_events JOIN jurisdictions USING (jurisdiction_id)
GROUP BY ALL
