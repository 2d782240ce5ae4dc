-- uses: valid_sales, sales_key, lookup_keys, lookup_or_unknown, date_partition_keys
SELECT
    sales_key.sales_key, invoice_key, product_key, customer_key, date_key, invoice_ts, quantity, unit_price,
    line_amount, transaction_type, quantity_outlier, price_outlier, partition_year, partition_month
FROM valid_sales
JOIN sales_key USING (source_row_number)
JOIN lookup_keys USING (source_row_number)
JOIN lookup_or_unknown USING (source_row_number)
JOIN date_partition_keys USING (source_row_number)
