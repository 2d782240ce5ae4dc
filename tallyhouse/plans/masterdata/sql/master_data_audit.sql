-- uses: valid_sales, most_frequent, product_history
WITH sold AS (
    SELECT stock_code, count(*) AS lines, sum(line_amount) AS amount FROM valid_sales GROUP BY ALL
), listed AS (
    SELECT * FROM product_history WHERE is_current
)
SELECT
    stock_code,
    CASE
        WHEN is_current ISNULL THEN 'NOT_IN_MASTER'
        WHEN sold.lines ISNULL THEN 'NEVER_SOLD'
        WHEN most_frequent.description = listed.description THEN 'MATCH'
        ELSE 'DIFFERS'
    END AS finding,
    most_frequent.description AS inferred_description,
    listed.description AS master_description,
    ifnull(sold.lines, 0) AS lines,
    ifnull(amount, 0) AS net_sales
FROM sold
JOIN most_frequent USING (stock_code)
FULL JOIN listed USING (stock_code)
