SELECT *, if(failed_critical = '', 'PASS', 'FAIL') AS status
FROM (
    SELECT
        run_id,
        count(*) AS checks,
        ifnull(string_agg(check_name, ';' ORDER BY check_name) FILTER (critical AND NOT passed), '') AS failed_critical,
        count(*) FILTER (NOT critical AND NOT passed) AS failed_warnings
    FROM (SELECT DISTINCT run_id, check_name, severity = 'CRITICAL' AS critical, passed FROM check_history)
    GROUP BY ALL
)
