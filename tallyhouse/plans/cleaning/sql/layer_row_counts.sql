-- uses: judged_lines
SELECT
    count(*) AS raw_rows,
    count(*) FILTER (len(reasons) = 0 AND is_first_copy) AS clean_rows,
    count(*) FILTER (len(reasons) > 0) AS rejected_rows,
    count(*) FILTER (len(reasons) = 0 AND NOT is_first_copy) AS duplicate_rows
FROM judged_lines
