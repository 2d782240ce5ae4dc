-- uses: basket_items
WITH RECURSIVE occurrences AS (
    SELECT invoice_no, [stock_code] AS stock_codes
    FROM basket_items
    QUALIFY count(*) OVER (PARTITION BY stock_code) >= 20
    UNION ALL
    SELECT invoice_no, list_append(stock_codes, stock_code)
    FROM occurrences
    JOIN basket_items USING (invoice_no)
    WHERE stock_code > stock_codes[-1] AND len(stock_codes) < 4
    QUALIFY count(*) OVER (PARTITION BY stock_codes, stock_code) >= 20
)
SELECT stock_codes, len(stock_codes)::INT AS set_size, count(*) AS baskets
FROM occurrences
WHERE len(stock_codes) > 1
GROUP BY ALL
