WITH starts AS (
    SELECT DISTINCT ON (run_id) run_id, source_hash, source_path, event_at AS started_at
    FROM run_events
    WHERE status = 'RUNNING'
    ORDER BY event_at, event_id
), ends AS (
    SELECT DISTINCT ON (run_id) * EXCLUDE (source_hash, source_path)
    FROM run_events
    WHERE status IN ('SUCCESS', 'FAILED')
    ORDER BY event_at DESC, event_id DESC
)
SELECT
    run_id,
    source_hash,
    source_path,
    started_at,
    event_at AS completed_at,
    ifnull(ends.status, 'RUNNING') AS status,
    if(ends.status = 'SUCCESS', COLUMNS('.*_rows'), NULL) AS '\0',
    if(ends.status = 'FAILED', error_message, NULL) AS error_message
FROM starts
FULL JOIN ends USING (run_id)
