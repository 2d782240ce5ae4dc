-- Clean lines with their customer's country in place of their own.
-- uses: valid_sales, dim_customer
SELECT valid_sales.* REPLACE (dim_customer.country AS country)
FROM valid_sales
JOIN dim_customer ON valid_sales.customer_id IS NOT DISTINCT FROM dim_customer.customer_id
