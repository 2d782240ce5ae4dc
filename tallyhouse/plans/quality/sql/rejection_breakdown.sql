-- uses: judged_lines
WITH arrivals AS (
    SELECT source_row_number, reasons, date_trunc('month', make_timestamp(epoch_us(arrived_at)))::DATE AS arrival_month
    FROM judged_lines
), months AS (
    SELECT arrival_month, count(*) AS arrived FROM arrivals GROUP BY ALL
)
SELECT
    arrival_month,
    reason,
    count(*) AS rejected_rows,
    100 * count(*) / arrived AS percentage,
    min(source_row_number) AS first_row_number
FROM (SELECT *, unnest(reasons) AS reason FROM arrivals)
NATURAL JOIN months
GROUP BY arrival_month, reason, arrived
