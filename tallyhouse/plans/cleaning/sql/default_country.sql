-- uses: typed_sales
SELECT source_row_number, country FROM typed_sales
