-- uses: parsed_files, read_raw_csv
WITH versions AS (
    SELECT
        file_id,
        source_path,
        lag(file_id) OVER deliveries AS previous_file_id,
        len(records) AS held_now,
        lag(len(records), 1, 0) OVER deliveries AS held_before
    FROM parsed_files
    WHERE file_status = 'OK'
    WINDOW deliveries AS (PARTITION BY source_path ORDER BY delivered_at, file_id)
), in_both AS (
    SELECT * EXCLUDE (source_row_number) FROM read_raw_csv
    INTERSECT ALL
    SELECT versions.file_id, earlier.* EXCLUDE (file_id, source_row_number)
    FROM versions
    JOIN read_raw_csv AS earlier ON earlier.file_id = previous_file_id
), compared AS (
    SELECT *, (SELECT count(*) FROM in_both WHERE in_both.file_id = versions.file_id) AS kept_records FROM versions
)
SELECT
    file_id,
    source_path,
    previous_file_id,
    held_now - kept_records AS added_records,
    held_before - kept_records AS removed_records,
    kept_records
FROM compared
