-- uses: valid_sales, surrogate_keys
SELECT DISTINCT ON (invoice_no)
    invoice_key,
    invoice_no,
    min(valid_sales.invoice_ts) OVER invoice AS invoice_ts,
    transaction_type,
    max(valid_sales.customer_id) OVER invoice AS customer_id,
    country
FROM valid_sales
NATURAL JOIN surrogate_keys
WINDOW invoice AS (PARTITION BY invoice_no)
ORDER BY invoice_no, source_row_number
