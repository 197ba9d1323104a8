WITH winners AS (
    SELECT DISTINCT ON (jurisdiction_id, tax_category, effective_from) *
    FROM rate_notices SEMI JOIN jurisdictions USING (jurisdiction_id)
    WHERE COLUMNS(*) IS NOT NULL AND combined_rate >= 0
    ORDER BY published_at DESC, notice_id DESC
), inserted AS (
    FROM winners ANTI JOIN tax_rates USING (jurisdiction_id, tax_category, effective_from)
), starts AS (
    SELECT jurisdiction_id, tax_category, effective_from FROM tax_rates
    UNION
    SELECT jurisdiction_id, tax_category, effective_from FROM inserted
)
SELECT r.rate_id, r.jurisdiction_id, r.tax_category,
       coalesce(w.is_taxable, r.is_taxable) AS is_taxable,
       coalesce(w.combined_rate, r.combined_rate) AS combined_rate,
       r.effective_from,
       (SELECT coalesce(min(n.effective_from) - 1, r.effective_to) FROM inserted n
        WHERE (n.jurisdiction_id, n.tax_category) = (r.jurisdiction_id, r.tax_category)
          AND n.effective_from BETWEEN r.effective_from AND coalesce(r.effective_to, 'infinity')
       ) AS effective_to,
       if(w.notice_id IS NULL, 'KEPT', 'UPDATED') AS origin
FROM tax_rates r LEFT JOIN winners w USING (jurisdiction_id, tax_category, effective_from)
UNION ALL
SELECT (SELECT coalesce(max(rate_id), 0) FROM tax_rates)
           + row_number() OVER (ORDER BY jurisdiction_id, tax_category, effective_from),
       jurisdiction_id, tax_category, is_taxable, combined_rate, effective_from,
       (SELECT min(s.effective_from) - 1 FROM starts s
        WHERE (s.jurisdiction_id, s.tax_category) = (n.jurisdiction_id, n.tax_category)
          AND s.effective_from > n.effective_from),
       'INSERTED'
FROM inserted n
