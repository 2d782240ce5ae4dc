-- uses: run_ledger
SELECT DISTINCT run_id, started_at, check_name, observed_value, threshold, passed
FROM run_ledger
NATURAL JOIN check_history
ORDER BY started_at DESC NULLS LAST, check_name, run_id
