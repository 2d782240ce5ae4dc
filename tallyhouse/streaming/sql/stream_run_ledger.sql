-- uses: run_ledger
SELECT * FROM run_ledger
