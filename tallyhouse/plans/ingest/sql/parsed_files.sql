-- Each delivered file with its status, its hash and, if it is loadable, its records.
-- uses: header_drift
WITH bodies AS (
    SELECT
        *,
        regexp_replace(try(decode(file_content)), '^[^\n]*', '') AS body,
        '(?:"(?:[^"]|"")*"|[^,"\n][^,\n]*?)??' AS field,
        '(' || field || '(?:,' || field || '){7})(?:\r?\n|$)' AS record
    FROM source_files
    NATURAL JOIN header_drift
)
SELECT
    file_id,
    source_path,
    delivered_at,
    sha256(file_content) AS sha256,
    CASE
        WHEN file_content ISNULL THEN 'MISSING'
        WHEN NOT matches THEN 'DRIFT'
        WHEN regexp_full_match(body, '(?:\r?\n|' || record || ')*') THEN 'OK'
        ELSE 'MALFORMED'
    END AS file_status,
    if(file_status = 'OK', regexp_extract_all(body, '(?:\r?\n)*' || record, 1), NULL) AS records
FROM bodies
