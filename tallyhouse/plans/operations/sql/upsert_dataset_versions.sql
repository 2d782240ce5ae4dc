WITH seen AS (
    SELECT DISTINCT ON (source_hash) *, max(event_at) OVER (PARTITION BY source_hash) AS last_seen_at
    FROM run_events
    WHERE status = 'RUNNING' AND source_hash NOTNULL
    ORDER BY event_at, event_id
)
SELECT version_registry.* REPLACE (greatest(last_processed_at, last_seen_at) AS last_processed_at)
FROM version_registry
LEFT JOIN seen USING (source_hash)
UNION ALL
SELECT
    source_hash,
    'data/archive/' || source_hash[:12] || '/' || string_split(source_path, '/')[-1],
    file_bytes,
    event_at,
    last_seen_at
FROM seen
ANTI JOIN version_registry USING (source_hash)
