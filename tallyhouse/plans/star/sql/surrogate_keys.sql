-- uses: valid_sales
SELECT DISTINCT dense_rank() OVER (ORDER BY invoice_no) AS invoice_key, invoice_no FROM valid_sales
