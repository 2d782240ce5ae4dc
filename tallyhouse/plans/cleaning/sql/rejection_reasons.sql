-- uses: judged_lines
SELECT source_row_number, coalesce(array_to_string(reasons, ';'), '') AS rejection_reason FROM judged_lines
