-- uses: assessed_lines
WITH categories AS (
    SELECT tax_category, sum(line_amount) AS sales, sum(tax_collected) AS tax,
           (sales * 100)::HUGEINT AS part,
           (SELECT nullif(sum(line_amount) * 100, 0)::HUGEINT FROM assessed_lines) AS whole
    FROM assessed_lines
    GROUP BY tax_category
)
SELECT tax_category,
       sales::DECIMAL(18, 2) AS sales,
       ((2000 * part + whole) // (2 * whole) * 0.1)::DECIMAL(18, 1) AS pct_of_sales,
       tax::DECIMAL(18, 2) AS tax_collected
FROM categories
