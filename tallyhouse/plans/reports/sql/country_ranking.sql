-- uses: lines_by_home_country
SELECT country, sum(line_amount)::DECIMAL(38, 2) AS net_sales
FROM lines_by_home_country
GROUP BY ALL
ORDER BY net_sales DESC, country
