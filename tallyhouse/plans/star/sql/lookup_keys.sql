-- uses: valid_sales
SELECT
    source_row_number,
    stock_code,
    invoice_no,
    dense_rank() OVER (ORDER BY stock_code) AS product_key,
    dense_rank() OVER (ORDER BY invoice_no) AS invoice_key
FROM valid_sales
