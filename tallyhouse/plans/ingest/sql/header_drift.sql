WITH first_lines AS (
    SELECT file_id, try(decode(unhex(regexp_extract(hex(file_content), '^((?:..)*?)(?:0A|$)', 1)))) AS line
    FROM source_files
), tidy AS (
    SELECT file_id, regexp_replace(line, '^\x{FEFF}|\r$', '', 'g') || ',' AS line FROM first_lines
), split AS (
    SELECT
        file_id,
        CASE
            WHEN line = ',' THEN []
            WHEN regexp_full_match(line, '(("([^"]|"")*"|[^,"][^,]*)?,)*') THEN [
                if(field ^@ '"', replace(field[2:-2], '""', '"'), field)
                FOR field IN regexp_extract_all(line, '("(?:[^"]|"")*"|[^,]*),', 1)
            ]
        END AS names
    FROM tidy
)
SELECT
    file_id,
    if(len(names) = 0, '', array_to_string(names, '|')) AS header,
    len(names)::INT AS field_count,
    names IS NOT DISTINCT FROM [
        'InvoiceNo', 'StockCode', 'Description', 'Quantity', 'InvoiceDate', 'UnitPrice', 'CustomerID', 'Country'
    ] AS matches
FROM split
