-- uses: check_results
SELECT *, if(bool_and(passed OR severity <> 'CRITICAL') OVER (), 'PASS', 'FAIL') AS status FROM check_results
