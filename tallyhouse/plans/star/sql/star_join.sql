-- uses: fact_sales, dim_product, dim_customer, dim_invoice, dim_date
SELECT
    sales_key, invoice_no, dim_invoice.invoice_ts AS invoice_opened_ts, stock_code, description,
    dim_customer.customer_id, dim_customer.country AS customer_country, full_date, day_name, is_weekend,
    fact_sales.transaction_type, quantity, line_amount
FROM fact_sales
JOIN dim_invoice USING (invoice_key)
JOIN dim_product USING (product_key)
JOIN dim_customer USING (customer_key)
JOIN dim_date USING (date_key)
