-- uses: sale_lines
WITH lines AS (
    SELECT *, date_trunc('month', min(invoice_ts) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM sale_lines
    WHERE customer_id NOTNULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM lines GROUP BY ALL
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, invoice_ts)::INT AS months_since,
    cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    count(DISTINCT customer_id) / cohort_size AS retention,
    sum(line_amount) AS gross_sales
FROM lines
NATURAL JOIN cohorts
GROUP BY cohort_month, months_since, cohort_size
