-- uses: valid_sales
SELECT transaction_type, count(*) AS lines, sum(line_amount)::DECIMAL(38, 2) AS amount
FROM valid_sales
GROUP BY ALL
ORDER BY ALL
