SELECT
    file_id,
    source_path,
    sha256(file_content) AS sha256,
    sha256[:12] AS source_version,
    octet_length(file_content) AS file_bytes,
    first(file_id) OVER (PARTITION BY file_content ORDER BY delivered_at, file_id) AS first_file_id
FROM source_files
WHERE file_content NOTNULL
