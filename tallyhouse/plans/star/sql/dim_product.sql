-- uses: most_frequent
SELECT rank() OVER (ORDER BY stock_code) AS product_key, * FROM most_frequent
