-- uses: dim_customer
SELECT customer_key, customer_id FROM dim_customer
