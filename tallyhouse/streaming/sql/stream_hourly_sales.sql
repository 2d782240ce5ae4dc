-- uses: accepted_arrivals
WITH lines AS (
    SELECT
        * EXCLUDE (source_row_number, arrived_at, is_first_copy),
        epoch_us(arrived_at) > epoch_us(invoice_ts + INTERVAL 48 HOURS) AS late,
        count(*) AS copies
    FROM accepted_arrivals
    GROUP BY ALL
)
SELECT
    date_trunc('hour', invoice_ts) AS hour_start,
    country,
    count(*) FILTER (NOT late) AS lines,
    ifnull(sum(line_amount) FILTER (NOT late), 0) AS net_sales,
    ifnull(sum(copies) FILTER (late), 0)::BIGINT AS late_lines
FROM lines
GROUP BY ALL
