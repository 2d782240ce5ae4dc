WITH tidy AS (
    SELECT * REPLACE (
        upper(replace(trim(stock_code, ' '), 'ß', 'ss')) AS stock_code,
        nullif(upper(replace(trim(description, ' '), 'ß', 'ss')), '') AS description
    )
    FROM product_master
), standing AS (
    SELECT DISTINCT ON (stock_code, effective_at) *, {d: description, c: category, p: list_price} AS state
    FROM tidy
    WHERE stock_code <> '' AND effective_at NOTNULL
    ORDER BY recorded_at DESC, change_id DESC
), opening AS (
    SELECT *
    FROM standing
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY stock_code ORDER BY effective_at)
)
SELECT
    stock_code,
    (rank() OVER timeline)::INT AS version_number,
    description,
    category,
    list_price,
    effective_at AS valid_from,
    lead(effective_at) OVER timeline AS valid_to,
    valid_to ISNULL AS is_current
FROM opening
WINDOW timeline AS (PARTITION BY stock_code ORDER BY effective_at)
