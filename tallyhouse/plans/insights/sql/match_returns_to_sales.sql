-- uses: valid_sales, sale_lines
SELECT DISTINCT ON (returned.source_row_number)
    returned.source_row_number AS return_row_number,
    sale.source_row_number AS sale_row_number,
    sale.invoice_no AS sale_invoice_no,
    (returned.invoice_ts::DATE - sale.invoice_ts::DATE)::INT AS days_to_return,
    abs(returned.quantity::BIGINT) > sale.quantity AS exceeds_sale
FROM valid_sales AS returned
LEFT JOIN sale_lines AS sale
    ON sale.customer_id = returned.customer_id
    AND sale.stock_code = returned.stock_code
    AND sale.invoice_ts <= returned.invoice_ts
WHERE returned.transaction_type = 'RETURN'
ORDER BY sale.invoice_ts DESC, sale.source_row_number DESC
