-- uses: lines_by_home_country, most_frequent
WITH sold AS (
    SELECT
        country,
        year(invoice_ts)::INT AS year,
        month(invoice_ts)::INT AS month,
        stock_code,
        sum(line_amount)::DECIMAL(38, 2) AS gross_sales
    FROM lines_by_home_country
    WHERE transaction_type = 'SALE'
    GROUP BY ALL
)
SELECT
    country,
    year,
    month,
    (rank() OVER (PARTITION BY country, year, month ORDER BY gross_sales DESC, stock_code))::INT AS sales_rank,
    stock_code,
    description,
    gross_sales
FROM sold
NATURAL JOIN most_frequent
QUALIFY sales_rank <= 10
