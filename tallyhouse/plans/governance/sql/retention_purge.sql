-- uses: valid_sales, deciding_customer_changes
WITH lines AS (
    SELECT valid_sales.*, invoice_ts >= '2010-07-01' AS kept, change_type IS NOT DISTINCT FROM 'DELETE' AS deleted
    FROM valid_sales
    LEFT JOIN deciding_customer_changes USING (customer_id)
)
SELECT
    year(invoice_ts)::INT AS year,
    month(invoice_ts)::INT AS month,
    count(*) FILTER (NOT kept) AS purged_lines,
    count(*) FILTER (kept AND deleted) AS erased_lines,
    count(*) FILTER (kept) AS kept_lines,
    count(DISTINCT customer_id) FILTER (kept AND NOT deleted) AS known_customers,
    ifnull(sum(line_amount) FILTER (kept), 0) AS net_sales
FROM lines
GROUP BY ALL
