-- uses: judged_lines
SELECT * EXCLUDE (arrived_at, reasons, is_first_copy), array_to_string(reasons, ';') AS rejection_reason
FROM judged_lines
WHERE len(reasons) > 0
