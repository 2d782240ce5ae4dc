-- uses: typed_sales
SELECT source_row_number, line_amount FROM typed_sales
