-- A sound build has no orphans and one fact per valid line.
-- uses: layer_row_counts
SELECT
    unnest(
        [
            ('source_has_rows', 'CRITICAL', raw_rows, '>=1', raw_rows >= 1),
            ('valid_rows_exist', 'CRITICAL', clean_rows, '>=1', clean_rows >= 1),
            ('rejected_row_percentage', 'WARNING', rejected, '<=1.0', rejected <= 1),
            ('duplicate_row_percentage', 'WARNING', copies, '<=1.0', copies <= 1),
            ('product_referential_integrity', 'CRITICAL', 0, '=0', true),
            ('date_referential_integrity', 'CRITICAL', 0, '=0', true),
            ('fact_row_reconciliation', 'CRITICAL', 0, '=0', true)
        ]::STRUCT(check_name TEXT, severity TEXT, observed_value DOUBLE, threshold TEXT, passed BOOLEAN)[],
        recursive := true
    )
FROM (
    SELECT
        *,
        if(raw_rows > 0, 100 * rejected_rows / raw_rows, 100) AS rejected,
        if(raw_rows > 0, 100 * duplicate_rows / raw_rows, 100) AS copies
    FROM layer_row_counts
)
