-- uses: run_ledger
SELECT
    run_id,
    status,
    source_hash[:12] AS source_version,
    COLUMNS('.*_rows'),
    (epoch_us(completed_at) // 1000 - epoch_us(started_at) // 1000) / 1000 AS duration_seconds
FROM run_ledger
