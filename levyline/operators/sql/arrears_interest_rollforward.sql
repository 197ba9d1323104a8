-- uses: filing_periods
WITH RECURSIVE owed AS (
    SELECT jurisdiction_id, yr::BIGINT * 12 + mo - 1 AS month_no, has_sales, unpaid
    FROM filing_periods SEMI JOIN jurisdictions USING (jurisdiction_id)
), statements (jurisdiction_id, month_no, opening, interest, shortfall, closing) AS (
    SELECT jurisdiction_id, min(month_no) - 1, NULL::DECIMAL(18, 2), NULL::DECIMAL(18, 2),
           NULL::DECIMAL(18, 2), 0::DECIMAL(18, 2)
    FROM owed
    WHERE has_sales
    GROUP BY jurisdiction_id
    UNION ALL
    SELECT s.jurisdiction_id, s.month_no + 1, s.closing,
           round(greatest(s.closing, 0) * 0.005, 2) AS accrued,
           coalesce(o.unpaid, 0) AS added,
           s.closing + accrued + added
    FROM statements s
    LEFT JOIN owed o ON o.jurisdiction_id = s.jurisdiction_id AND o.month_no = s.month_no + 1
    WHERE s.month_no < 2026 * 12 + 5
)
SELECT jurisdiction_id, (month_no // 12)::INT AS yr, (month_no % 12 + 1)::INT AS mo,
       opening AS opening_balance, interest, shortfall, closing AS closing_balance
FROM statements
WHERE opening IS NOT NULL
