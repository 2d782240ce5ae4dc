-- uses: valid_sales
SELECT
    invoice_ts::DATE AS full_date,
    year(invoice_ts)::INT AS year,
    month(invoice_ts)::INT AS month,
    count(DISTINCT invoice_no) AS invoice_count,
    ifnull(sum(line_amount) FILTER (transaction_type = 'SALE'), 0) AS gross_sales,
    ifnull(sum(line_amount) FILTER (transaction_type = 'RETURN'), 0) AS returns,
    sum(line_amount) AS net_sales
FROM valid_sales
GROUP BY ALL
