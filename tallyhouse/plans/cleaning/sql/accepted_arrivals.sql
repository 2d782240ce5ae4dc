-- The typed lines that break no rule, copies included, with their arrival.
-- uses: judged_lines
SELECT * EXCLUDE (reasons) FROM judged_lines WHERE len(reasons) = 0
