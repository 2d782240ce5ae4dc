-- uses: usable_totals, valid_sales
WITH declared AS (
    SELECT DISTINCT ON (invoice_no) * FROM usable_totals ORDER BY sent_at DESC, total_id DESC
), loaded AS (
    SELECT invoice_no, count(*) AS loaded_lines, sum(line_amount) AS loaded_amount FROM valid_sales GROUP BY ALL
)
SELECT
    invoice_no, declared_lines, declared_amount, loaded_lines, loaded_amount,
    loaded_amount - declared_amount AS amount_gap,
    CASE
        WHEN total_id ISNULL THEN 'NO_TOTAL'
        WHEN loaded_lines ISNULL THEN 'NO_LINES'
        WHEN loaded_lines = declared_lines AND amount_gap = 0 THEN 'MATCH'
        ELSE 'MISMATCH'
    END AS finding
FROM declared
FULL JOIN loaded USING (invoice_no)
