-- uses: check_results
SELECT * FROM check_results WHERE check_name = 'date_referential_integrity'
