-- uses: typed_sales
SELECT source_row_number, transaction_type FROM typed_sales
