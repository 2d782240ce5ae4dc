-- The three lists hold the fixed steps of a load: targets, sources and transformations.
-- uses: run_ledger
SELECT
    run_id,
    unnest(['staging.valid_sales', 'warehouse.fact_sales', 'data/exports/sales']) AS target_object,
    unnest(['raw.invoice_feed', 'staging.valid_sales', 'warehouse.fact_sales']) AS source_object,
    unnest([
        'type conversion, validation, standardization, deduplication',
        'surrogate-key lookup and metric derivation',
        'year/month partitioned Parquet export'
    ]) AS transformation,
    completed_at AS recorded_at,
    source_hash
FROM run_ledger
WHERE status = 'SUCCESS'
