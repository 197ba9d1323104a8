SELECT DISTINCT *
FROM billing_feed
WHERE COLUMNS(*) IS NOT NULL
  AND change_type IN ('UPSERT', 'VOID')
  AND quantity > 0 AND unit_price >= 0 AND tax_collected >= 0
