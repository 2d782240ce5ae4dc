SELECT
    * EXCLUDE (customer_id, same_as, country),
    try(round_even(regexp_extract(
        COLUMNS('customer_id|same_as'), '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1
    )::DOUBLE, 0)::BIGINT) AS '\0',
    if(trim(country, ' ') <> '', trim(country, ' '), 'Unknown') AS country
FROM customer_master
