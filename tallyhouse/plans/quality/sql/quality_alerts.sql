-- uses: report_entries
SELECT run_id, list(entry ORDER BY place NULLS LAST, entry.name) AS alerts, max(checked_at) AS alerted_at
FROM report_entries
WHERE NOT entry.passed
GROUP BY ALL
