-- uses: valid_sales, most_frequent
WITH sold AS (
    SELECT stock_code, sum(line_amount)::DECIMAL(38, 2) AS gross_sales
    FROM valid_sales
    WHERE transaction_type = 'SALE'
    GROUP BY ALL
)
SELECT * FROM most_frequent NATURAL JOIN sold ORDER BY gross_sales DESC, stock_code LIMIT 10
