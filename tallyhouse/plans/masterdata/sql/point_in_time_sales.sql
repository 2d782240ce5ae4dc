-- uses: valid_sales, product_history, customer_history
SELECT
    source_row_number, line.stock_code, line.customer_id, invoice_ts, category, list_price,
    unit_price::DECIMAL(19, 4) - list_price AS price_gap, account.country AS master_country, segment
FROM valid_sales AS line
LEFT JOIN product_history AS product
    ON product.stock_code = line.stock_code
    AND product.valid_from <= invoice_ts AND invoice_ts < ifnull(product.valid_to, 'infinity')
LEFT JOIN customer_history AS account
    ON account.customer_id = line.customer_id
    AND account.valid_from <= invoice_ts AND invoice_ts < ifnull(account.valid_to, 'infinity')
