-- uses: valid_sales
SELECT
    invoice_no,
    stock_code,
    invoice_ts,
    count(*) AS lines,
    min(source_row_number) AS first_row_number,
    max(source_row_number) AS last_row_number,
    count(DISTINCT quantity) AS distinct_quantities,
    count(DISTINCT unit_price) AS distinct_prices,
    sum(line_amount) AS net_amount
FROM valid_sales
GROUP BY ALL
HAVING lines > 1
