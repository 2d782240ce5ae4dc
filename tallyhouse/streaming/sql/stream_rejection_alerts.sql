-- uses: judged_lines
SELECT *, 100 * rejected_rows / raw_rows AS rejected_percentage, 100 * rejected_rows <= raw_rows AS passed
FROM (
    SELECT
        make_timestamp(epoch_us(arrived_at))::DATE AS arrival_date,
        count(*) AS raw_rows,
        count(*) FILTER (len(reasons) > 0) AS rejected_rows
    FROM judged_lines
    GROUP BY ALL
)
