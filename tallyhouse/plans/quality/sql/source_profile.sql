-- uses: typed_sales
WITH cells AS (
    SELECT
        strftime(raw.arrived_at AT TIME ZONE 'UTC', '%Y-%m') AS month,
        unnest([
            {column_name: 'invoice_no', value: raw.invoice_no, unreadable: false},
            {column_name: 'stock_code', value: raw.stock_code, unreadable: false},
            {column_name: 'description', value: raw.description, unreadable: false},
            {column_name: 'quantity', value: raw.quantity, unreadable: typed.quantity ISNULL},
            {column_name: 'invoice_date', value: raw.invoice_date, unreadable: typed.invoice_ts ISNULL},
            {column_name: 'unit_price', value: raw.unit_price, unreadable: typed.unit_price ISNULL},
            {column_name: 'customer_id', value: raw.customer_id, unreadable: typed.customer_id ISNULL},
            {column_name: 'country', value: raw.country, unreadable: false}
        ], recursive := true)
    FROM invoice_feed AS raw
    JOIN typed_sales AS typed USING (source_row_number)
), counted AS (
    SELECT
        *,
        regexp_matches(value, '[^ ]') AS filled,
        count(*) OVER (PARTITION BY period, column_name, value) AS equal_rows
    FROM (SELECT *, unnest([month, 'ALL']) AS period FROM cells)
)
SELECT
    period,
    column_name,
    count(*) AS total_rows,
    count(*) FILTER (value ISNULL) AS null_rows,
    count(*) FILTER (NOT filled) AS blank_rows,
    count(*) FILTER (filled AND unreadable) AS unreadable_rows,
    count(DISTINCT value) FILTER (filled) AS distinct_values,
    first(value ORDER BY equal_rows DESC, value) FILTER (filled) AS top_value,
    ifnull(max(equal_rows) FILTER (filled), 0) AS top_rows,
    (max(length(value)) FILTER (filled))::INT AS max_length
FROM counted
GROUP BY ALL
