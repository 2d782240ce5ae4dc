-- uses: run_ledger, freshness_alerts, volume_change_alerts, parsed_files
SELECT 'RUN_FAILED' AS kind, 'CRITICAL' AS severity, run_id AS subject, completed_at AS "at", error_message AS detail
FROM run_ledger
WHERE status = 'FAILED'
UNION
SELECT 'SOURCE_STALE', 'WARNING', source_path, gap_start, NULL FROM freshness_alerts
UNION
SELECT 'VOLUME_CHANGED', 'WARNING', run_id, completed_at, alert
FROM volume_change_alerts
JOIN run_ledger USING (run_id)
WHERE alert <> 'NONE'
UNION
SELECT 'CHECK_FAILED', severity, run_id, checked_at, check_name FROM check_history WHERE NOT passed
UNION
SELECT 'FILE_REFUSED', 'CRITICAL', source_path, delivered_at, file_status FROM parsed_files WHERE file_status <> 'OK'
