-- Every feed line typed, with its arrival, the rules it breaks and its place among its copies.
WITH shaped AS (
    SELECT
        source_row_number,
        arrived_at,
        -- DuckDB's upper() maps letter by letter, so the one expanding letter in use is spelled out.
        upper(replace(trim(COLUMNS(['invoice_no', 'stock_code', 'description']), ' '), 'ß', 'ss')),
        regexp_extract(
            COLUMNS(['quantity', 'unit_price', 'customer_id']),
            '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$',
            1
        ),
        regexp_extract(invoice_date, '^ *(\d{4}(-\d\d?){2} \d\d?(:\d\d?){2}) *$', 1),
        trim(country, ' ')
    FROM invoice_feed
), parsed AS (
    SELECT
        source_row_number,
        arrived_at,
        invoice_no,
        stock_code,
        if(label <> '', label, NULL) AS description,
        try(units::DECIMAL(12, 0)::INTEGER) AS quantity,
        try(strptime(moment, '%Y-%m-%d %H:%M:%S')) AS invoice_ts,
        try(price::DECIMAL(18, 4)) AS unit_price,
        try(round_even(buyer::DOUBLE, 0)::BIGINT) AS customer_id,
        if(place <> '', place, 'Unknown') AS country
    FROM shaped AS _ (source_row_number, arrived_at, invoice_no, stock_code, label, units, price, buyer, moment, place)
)
SELECT
    *,
    if(starts_with(invoice_no, 'C') OR quantity < 0, 'RETURN', 'SALE') AS transaction_type,
    quantity * unit_price::DECIMAL(19, 4) AS line_amount,
    [
        rule.name FOR rule IN [
            {name: 'missing_invoice', broken: coalesce(invoice_no, '') = ''},
            {name: 'missing_stock_code', broken: coalesce(stock_code, '') = ''},
            {name: 'invalid_quantity', broken: quantity IS NULL},
            {name: 'zero_quantity', broken: quantity = 0},
            {name: 'invalid_invoice_date', broken: invoice_ts IS NULL},
            {name: 'invalid_unit_price', broken: unit_price IS NULL},
            {name: 'negative_unit_price', broken: unit_price < 0}
        ] IF rule.broken
    ] AS reasons,
    source_row_number = min(source_row_number) OVER same_values AS is_first_copy
FROM parsed
WINDOW same_values AS (
    PARTITION BY invoice_no, stock_code, description, quantity, invoice_ts, unit_price, customer_id, country
)
