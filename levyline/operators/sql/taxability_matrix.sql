WITH treatments AS (
    SELECT tax_category, state_code, if(bool_or(is_taxable = 1), 'Taxable', 'Exempt') AS treatment
    FROM tax_rates JOIN jurisdictions USING (jurisdiction_id)
    WHERE effective_to IS NULL
    GROUP BY ALL
)
PIVOT treatments
ON state_code IN ('CA', 'TX', 'NY', 'FL', 'WA')
USING any_value(treatment)
GROUP BY tax_category
