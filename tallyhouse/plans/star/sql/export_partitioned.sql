-- uses: fact_sales
SELECT
    '000000001234' AS version,
    partition_year,
    partition_month,
    count(*) AS fact_rows,
    sum(line_amount) AS net_sales,
    min(sales_key) AS min_sales_key,
    max(sales_key) AS max_sales_key
FROM fact_sales
GROUP BY ALL
