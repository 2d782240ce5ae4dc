-- uses: typed_sales
SELECT source_row_number, description FROM typed_sales
