-- A value exceeds the one at some position exactly when more values than that position are smaller.
-- uses: dedupe_keep_first
SELECT
    *,
    rank() OVER (ORDER BY abs(quantity::BIGINT)) - 1 > 99 * (count(*) OVER () - 1) // 100 AS quantity_outlier,
    rank() OVER (ORDER BY unit_price) - 1 > 99 * (count(*) OVER () - 1) // 100 AS price_outlier
FROM dedupe_keep_first
