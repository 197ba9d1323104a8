-- uses: usable_events
SELECT DISTINCT event_id,
       CASE WHEN event_id IN (SELECT event_id FROM usable_events) THEN 'ACCEPTED'
            WHEN event_id NOT IN (SELECT event_id FROM billing_feed WHERE COLUMNS(*) IS NOT NULL)
                THEN 'MISSING_VALUE'
            WHEN change_type NOT IN ('UPSERT', 'VOID') THEN 'BAD_TYPE'
            ELSE 'BAD_AMOUNT' END AS outcome,
       line_id, posted_at::DATE AS posted_date, days_late, line_amount
FROM billing_feed
LEFT JOIN (
    SELECT event_id,
           (posted_at::DATE - txn_date)::INT AS days_late,
           (quantity * unit_price)::DECIMAL(18, 2) AS line_amount
    FROM usable_events
) USING (event_id)
