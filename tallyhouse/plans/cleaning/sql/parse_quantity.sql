-- uses: typed_sales
SELECT source_row_number, quantity FROM typed_sales
