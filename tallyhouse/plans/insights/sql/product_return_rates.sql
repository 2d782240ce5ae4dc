-- uses: valid_sales
SELECT *, returned_units / nullif(sold_units, 0) AS return_rate
FROM (
    SELECT
        stock_code,
        ifnull(sum(quantity) FILTER (transaction_type = 'SALE'), 0)::BIGINT AS sold_units,
        ifnull(sum(abs(quantity::BIGINT)) FILTER (transaction_type = 'RETURN'), 0)::BIGINT AS returned_units,
        ifnull(sum(line_amount) FILTER (transaction_type = 'SALE'), 0) AS gross_sales,
        ifnull(sum(line_amount) FILTER (transaction_type = 'RETURN'), 0) AS returns
    FROM valid_sales
    GROUP BY ALL
)
