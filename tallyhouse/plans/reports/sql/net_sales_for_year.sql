-- uses: daily_sales_summary
SELECT year, month, sum(net_sales) AS net_sales FROM daily_sales_summary GROUP BY ALL HAVING year = 2011 ORDER BY ALL
