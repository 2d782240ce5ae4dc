-- uses: basket_items
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY stock_code) AS held_by FROM basket_items
), pairs AS (
    SELECT
        a.stock_code AS code_a,
        b.stock_code AS code_b,
        count(*) AS baskets,
        a.held_by AS baskets_a,
        b.held_by AS baskets_b
    FROM items AS a
    JOIN items AS b ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code
    GROUP BY ALL
    HAVING baskets >= 5
)
SELECT
    *,
    baskets / baskets_a AS confidence,
    baskets * (SELECT count(DISTINCT invoice_no) FROM basket_items) / (baskets_a * baskets_b) AS lift
FROM pairs
