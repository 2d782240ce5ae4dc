-- uses: valid_sales
WITH paused AS (
    SELECT *, invoice_ts - lag(invoice_ts) OVER (PARTITION BY invoice_no ORDER BY invoice_ts) AS pause FROM valid_sales
), numbered AS (
    SELECT
        *,
        count(*) FILTER (pause > INTERVAL 30 MINUTES) OVER (PARTITION BY invoice_no ORDER BY invoice_ts) AS sitting
    FROM paused
)
SELECT
    invoice_no,
    min(invoice_ts) AS first_ts,
    max(invoice_ts) AS last_ts,
    count(*) AS lines,
    sum(line_amount) AS net_amount,
    max(customer_id) AS customer_id
FROM numbered
GROUP BY invoice_no, sitting
