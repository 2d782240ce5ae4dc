-- uses: lines_by_home_country
SELECT
    period,
    grouping(home) = 1 AS all_countries,
    ifnull(home, 'ALL') AS country,
    count(*) AS lines,
    count(DISTINCT invoice_no) AS invoices,
    count(DISTINCT customer_id) AS customers,
    ifnull(sum(line_amount) FILTER (transaction_type = 'SALE'), 0) AS gross_sales,
    sum(line_amount) AS net_sales
FROM (
    SELECT *, country AS home, unnest([strftime(invoice_ts, '%Y-%m'), strftime(invoice_ts, '%Y'), 'ALL']) AS period
    FROM lines_by_home_country
)
GROUP BY period, ROLLUP (home)
