-- uses: run_ledger
WITH runs AS (
    SELECT
        *,
        if(status = 'SUCCESS', (epoch_us(completed_at) - epoch_us(started_at)) / 1e6, NULL) AS seconds,
        row_number() OVER (PARTITION BY source_path ORDER BY started_at, run_id) AS place
    FROM run_ledger
    WHERE source_path NOTNULL
), since_success AS (
    SELECT *, place - max(if(status = 'SUCCESS', place, 0)) OVER (PARTITION BY source_path ORDER BY place) AS streak
    FROM runs
)
SELECT
    source_path,
    count(*) FILTER (status = 'SUCCESS') AS succeeded,
    count(*) FILTER (status = 'FAILED') AS failed,
    count(*) FILTER (status = 'RUNNING') AS unfinished,
    median(seconds) AS median_seconds,
    quantile_cont(seconds, 0.95) AS p95_seconds,
    max(streak) AS longest_failure_streak
FROM since_success
GROUP BY ALL
