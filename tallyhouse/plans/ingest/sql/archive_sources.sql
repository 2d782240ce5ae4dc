-- uses: fingerprint_sources, header_drift
SELECT sha256, source_version, source_path, delivered_at AS archived_at, file_bytes
FROM fingerprint_sources
NATURAL JOIN header_drift
NATURAL JOIN source_files
WHERE matches AND file_id = first_file_id
