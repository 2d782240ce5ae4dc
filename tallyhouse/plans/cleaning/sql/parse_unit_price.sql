-- uses: typed_sales
SELECT source_row_number, unit_price FROM typed_sales
