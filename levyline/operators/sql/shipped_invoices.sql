-- uses: billed_invoices
SELECT * FROM billed_invoices JOIN jurisdictions USING (jurisdiction_id)
