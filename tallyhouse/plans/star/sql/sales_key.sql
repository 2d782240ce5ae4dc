-- uses: valid_sales
SELECT
    source_row_number,
    sha256(format('{}|{}|{}|{}', source_row_number, invoice_no, stock_code, invoice_ts)) AS sales_key
FROM valid_sales
