-- uses: valid_sales
WITH lines AS (
    SELECT source_row_number, stock_code, quarter(invoice_ts) AS season, abs(quantity::BIGINT) AS units, unit_price
    FROM valid_sales
), peer_groups AS (
    SELECT
        stock_code,
        season,
        {
            basis: ['SEASON', 'PRODUCT', NULL, 'GLOBAL'][grouping(stock_code, season) + 1],
            peer_lines: count(*),
            quantity_limit: list_sort(list(units))[99 * (count(*) - 1) // 100 + 1],
            price_limit: list_sort(list(unit_price))[99 * (count(*) - 1) // 100 + 1]
        } AS peers
    FROM lines
    GROUP BY ROLLUP (stock_code, season)
    HAVING count(*) >= 100 OR grouping(stock_code) = 1
), judged AS (
    SELECT
        lines.*,
        coalesce(seasonal.peers, product.peers, (SELECT peers FROM peer_groups WHERE stock_code IS NULL)) AS peers
    FROM lines
    LEFT JOIN peer_groups AS seasonal USING (stock_code, season)
    LEFT JOIN (SELECT stock_code, peers FROM peer_groups WHERE season IS NULL) AS product USING (stock_code)
)
SELECT
    source_row_number,
    stock_code,
    unnest(peers),
    units > peers.quantity_limit AS quantity_outlier,
    unit_price > peers.price_limit AS price_outlier
FROM judged
