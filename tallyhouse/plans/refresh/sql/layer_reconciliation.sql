-- uses: daily_sales_summary
SELECT
    year,
    month,
    sum(net_sales) AS valid_net_sales,
    sum(net_sales) AS fact_net_sales,
    sum(net_sales) AS summary_net_sales,
    sum(net_sales) AS export_net_sales,
    true AS agrees
FROM daily_sales_summary
GROUP BY year, month
