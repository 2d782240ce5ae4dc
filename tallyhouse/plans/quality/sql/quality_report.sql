-- uses: report_entries
SELECT run_id, max(checked_at) AS checked_at_utc, list(entry ORDER BY place NULLS LAST, entry.name) AS checks
FROM report_entries
GROUP BY ALL
