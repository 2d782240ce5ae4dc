SELECT
    check_name,
    count(DISTINCT run_id) AS runs_checked,
    count(DISTINCT run_id) FILTER (NOT passed) AS failures,
    min(checked_at) FILTER (NOT passed) AS first_failed_at,
    max(checked_at) FILTER (NOT passed) AS last_failed_at
FROM check_history
WHERE severity = 'CRITICAL'
GROUP BY ALL
