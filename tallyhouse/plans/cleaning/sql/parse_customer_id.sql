-- uses: typed_sales
SELECT source_row_number, customer_id FROM typed_sales
