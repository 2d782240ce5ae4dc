-- uses: run_ledger, quality_report
WITH aged AS (
    SELECT *, row_number() OVER (PARTITION BY source_path ORDER BY started_at DESC, run_id DESC) - 1 AS later_runs
    FROM run_ledger
    WHERE source_path NOTNULL
), sources AS (
    SELECT
        source_path,
        first(aged.run_id ORDER BY later_runs) AS run_id,
        first(aged.status ORDER BY later_runs) AS status,
        first(aged.run_id ORDER BY later_runs) FILTER (aged.status = 'SUCCESS') AS good_run_id,
        first(source_hash ORDER BY later_runs) FILTER (aged.status = 'SUCCESS') AS good_source_hash,
        ifnull(min(later_runs) FILTER (aged.status = 'SUCCESS'), count(*)) AS runs_since_good
    FROM aged
    GROUP BY source_path
)
SELECT sources.*, quality_report.run_id NOTNULL AS report_found, checked_at_utc, checks
FROM sources
LEFT JOIN quality_report USING (run_id)
