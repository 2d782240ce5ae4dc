-- uses: valid_sales
SELECT stock_code, first(shown ORDER BY votes DESC, shown) AS description
FROM (
    SELECT stock_code, description, ifnull(description, 'UNKNOWN PRODUCT') AS shown, count(*) AS votes
    FROM valid_sales
    GROUP BY ALL
)
GROUP BY ALL
