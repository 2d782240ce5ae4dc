-- uses: sale_lines
WITH buyers AS (
    SELECT
        customer_id,
        (max(max(invoice_ts::DATE)) OVER () - max(invoice_ts::DATE))::INT AS recency_days,
        count(DISTINCT invoice_no) AS frequency,
        sum(line_amount) AS monetary
    FROM sale_lines
    WHERE customer_id NOTNULL
    GROUP BY customer_id
)
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS monetary_score
FROM buyers
