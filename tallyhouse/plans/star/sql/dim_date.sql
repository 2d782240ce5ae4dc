-- uses: valid_sales
SELECT
    replace(full_date::TEXT, '-', '')::INT AS date_key,
    full_date,
    extract(YEAR FROM full_date)::INT AS year,
    extract(QUARTER FROM full_date)::INT AS quarter,
    extract(MONTH FROM full_date)::INT AS month,
    strftime(full_date, '%B') AS month_name,
    extract(DAY FROM full_date)::INT AS day,
    extract(DOW FROM full_date)::INT AS day_of_week,
    strftime(full_date, '%A') AS day_name,
    extract(ISODOW FROM full_date) > 5 AS is_weekend
FROM (SELECT invoice_ts::DATE AS full_date FROM valid_sales GROUP BY ALL)
