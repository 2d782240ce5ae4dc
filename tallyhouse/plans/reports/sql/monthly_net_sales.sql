-- uses: valid_sales
SELECT year(invoice_ts)::INT AS year, month(invoice_ts)::INT AS month, sum(line_amount)::DECIMAL(38, 2) AS net_sales
FROM valid_sales
GROUP BY ALL
ORDER BY ALL
