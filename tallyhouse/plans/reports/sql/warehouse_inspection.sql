-- uses: valid_sales
SELECT
    min(invoice_ts) AS first_ts,
    max(invoice_ts) AS last_ts,
    count(DISTINCT stock_code) AS products,
    count(DISTINCT customer_id) + 1 AS customers,
    count(DISTINCT invoice_no) AS invoices,
    count(DISTINCT invoice_ts::DATE) AS dates,
    count(*) - count(customer_id) AS unknown_customer_facts,
    sum(if(quantity_outlier, 1, 0))::BIGINT AS quantity_outliers,
    sum(if(price_outlier, 1, 0))::BIGINT AS price_outliers
FROM valid_sales
