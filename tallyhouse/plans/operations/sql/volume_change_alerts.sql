-- uses: run_ledger
SELECT
    run_id,
    source_path,
    raw_rows,
    if(count(*) OVER recent >= 3, median(raw_rows::DOUBLE) OVER recent, NULL) AS baseline_rows,
    CASE
        WHEN raw_rows < baseline_rows / 2 THEN 'DROP'
        WHEN raw_rows > baseline_rows * 2 THEN 'SPIKE'
        ELSE 'NONE'
    END AS alert
FROM run_ledger
WHERE status = 'SUCCESS' AND source_path NOTNULL AND raw_rows NOTNULL
WINDOW recent AS (PARTITION BY source_path ORDER BY started_at, run_id ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
