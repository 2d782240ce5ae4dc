-- uses: run_ledger
WITH marks AS (
    SELECT source_path, min(started_at) AS gap_start FROM run_ledger GROUP BY ALL
    UNION
    SELECT source_path, completed_at FROM run_ledger WHERE status = 'SUCCESS'
), gaps AS (
    SELECT *, lead(gap_start) OVER (PARTITION BY source_path ORDER BY gap_start) AS gap_end
    FROM marks
    WHERE source_path NOTNULL
)
SELECT *, (epoch_us(ifnull(gap_end, (SELECT max(event_at) FROM run_events))) - epoch_us(gap_start)) / 3.6e9 AS gap_hours
FROM gaps
WHERE gap_hours > 26
