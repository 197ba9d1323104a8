-- uses: assessed_lines
WITH interstate AS (
    SELECT a.*, a.billing_error <> 0 AND EXISTS (
        FROM tax_rates h JOIN jurisdictions j USING (jurisdiction_id)
        WHERE j.state_code = a.home_state
          AND j.locality IS NULL
          AND h.tax_category = a.tax_category
          AND a.txn_date BETWEEN h.effective_from AND coalesce(h.effective_to, 'infinity')
          AND a.tax_collected
              = if(h.is_taxable = 0, 0, round(a.line_amount::DECIMAL(28, 2) * h.combined_rate, 2))
    ) AS missourced
    FROM assessed_lines a
    WHERE a.rate_id IS NOT NULL AND a.exemption_applied = 0 AND a.home_state <> a.state_code
)
SELECT home_state, state_code AS ship_state,
       count(*) AS interstate_rows,
       count(*) FILTER (missourced) AS missourced_rows,
       sum(if(missourced, billing_error, 0))::DECIMAL(18, 2) AS net_shortfall
FROM interstate
GROUP BY ALL
