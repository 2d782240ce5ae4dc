-- uses: fact_sales
SELECT count(*) AS fact_rows, count(DISTINCT sales_key) AS distinct_sales_keys FROM fact_sales
