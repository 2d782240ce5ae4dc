-- uses: accepted_arrivals
WITH loaded AS (
    SELECT DISTINCT
        unnest(if(arrived_at < TIMESTAMPTZ '2011-10-01 00:00:00+00', [1, 2], [2])) AS run_number,
        * EXCLUDE (source_row_number, arrived_at, is_first_copy)
    FROM accepted_arrivals
)
SELECT
    run_number,
    year(invoice_ts)::INT AS partition_year,
    month(invoice_ts)::INT AS partition_month,
    count(*) AS fact_rows,
    sum(line_amount) AS net_sales,
    run_number = 2 AS in_warehouse
FROM loaded
GROUP BY ALL
