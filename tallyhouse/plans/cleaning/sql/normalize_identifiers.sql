-- uses: typed_sales
SELECT source_row_number, invoice_no, stock_code FROM typed_sales
