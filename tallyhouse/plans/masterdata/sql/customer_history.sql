-- uses: typed_customer_changes
WITH standing AS (
    SELECT DISTINCT ON (customer_id, effective_at)
        *, if(change_type = 'DELETE', NULL, {c: country, s: segment}) AS state
    FROM typed_customer_changes
    WHERE customer_id NOTNULL AND effective_at NOTNULL
    ORDER BY recorded_at DESC, change_id DESC
), turning AS (
    SELECT *
    FROM standing
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY effective_at)
)
SELECT
    customer_id,
    effective_at AS valid_from,
    lead(effective_at) OVER (PARTITION BY customer_id ORDER BY effective_at) AS valid_to,
    country,
    segment,
    valid_to ISNULL AS is_current
FROM turning
QUALIFY change_type <> 'DELETE'
