-- uses: lines_by_home_country
WITH traded AS (
    SELECT country, invoice_ts::DATE AS full_date, sum(line_amount) AS amount FROM lines_by_home_country GROUP BY ALL
), calendar AS (
    SELECT country, unnest(generate_series(min(full_date), max(full_date), INTERVAL 1 DAY))::DATE AS full_date
    FROM traded
    GROUP BY country
), series AS (
    SELECT country, full_date, ifnull(amount, 0) AS net_sales FROM calendar NATURAL LEFT JOIN traded
)
SELECT
    *,
    sum(net_sales) OVER (days RANGE INTERVAL 6 DAYS PRECEDING) AS net_7_days,
    sum(net_sales) OVER (days RANGE INTERVAL 27 DAYS PRECEDING) AS net_28_days,
    sum(net_sales) OVER (PARTITION BY country, year(full_date) ORDER BY full_date) AS net_year_to_date,
    sum(net_sales) OVER (days RANGE BETWEEN INTERVAL 364 DAYS PRECEDING AND INTERVAL 364 DAYS PRECEDING) AS net_year_ago
FROM series
WINDOW days AS (PARTITION BY country ORDER BY full_date)
