-- uses: accepted_arrivals
WITH lines AS (
    SELECT
        * EXCLUDE (source_row_number, arrived_at, is_first_copy),
        min(arrived_at) < TIMESTAMPTZ '2011-12-01 00:00:00+00' AS early
    FROM accepted_arrivals
    GROUP BY ALL
)
SELECT
    invoice_ts::DATE AS full_date,
    count(*) FILTER (NOT early) AS added_lines,
    nullif(count(DISTINCT invoice_no) FILTER (early), 0) AS invoice_count_before,
    count(DISTINCT invoice_no) AS invoice_count_after,
    sum(line_amount) FILTER (early) AS net_sales_before,
    sum(line_amount) AS net_sales_after
FROM lines
GROUP BY ALL
HAVING added_lines > 0
