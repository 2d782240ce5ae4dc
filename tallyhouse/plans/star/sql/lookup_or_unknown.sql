-- uses: valid_sales
SELECT
    source_row_number,
    customer_id,
    if(customer_id ISNULL, 0, dense_rank() OVER (ORDER BY customer_id NULLS LAST)) AS customer_key
FROM valid_sales
