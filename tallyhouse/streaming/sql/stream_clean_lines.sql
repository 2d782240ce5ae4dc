-- uses: dedupe_keep_first
SELECT * EXCLUDE (source_row_number) FROM dedupe_keep_first
