-- uses: sale_lines
SELECT
    *,
    rank() OVER best_first AS sales_rank,
    sum(gross_sales) OVER best_first AS cumulative_sales,
    CASE
        WHEN 100 * (cumulative_sales - gross_sales) < 80 * sum(gross_sales) OVER () THEN 'A'
        WHEN 100 * (cumulative_sales - gross_sales) < 95 * sum(gross_sales) OVER () THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM (SELECT stock_code, sum(line_amount) AS gross_sales FROM sale_lines GROUP BY ALL)
WINDOW best_first AS (ORDER BY gross_sales DESC, stock_code)
