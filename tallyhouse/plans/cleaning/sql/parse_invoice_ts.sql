-- uses: typed_sales
SELECT source_row_number, invoice_ts FROM typed_sales
