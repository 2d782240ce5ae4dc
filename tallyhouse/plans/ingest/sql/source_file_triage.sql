-- uses: parsed_files
SELECT file_id, source_path, file_status, len(records) AS record_count FROM parsed_files
