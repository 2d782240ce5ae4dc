-- uses: parsed_files
WITH numbered AS (
    SELECT file_id, generate_subscripts(records, 1) AS source_row_number, unnest(records) AS record FROM parsed_files
), split AS (
    SELECT
        *,
        [
            nullif(if(field ^@ '"', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS fields
    FROM numbered
)
SELECT
    file_id, source_row_number, fields[1] AS invoice_no, fields[2] AS stock_code, fields[3] AS description,
    fields[4] AS quantity, fields[5] AS invoice_date, fields[6] AS unit_price, fields[7] AS customer_id,
    fields[8] AS country
FROM split
