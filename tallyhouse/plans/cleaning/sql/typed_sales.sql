-- uses: judged_lines
SELECT * EXCLUDE (arrived_at, reasons, is_first_copy) FROM judged_lines
