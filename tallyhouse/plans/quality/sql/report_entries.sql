-- Each stored check once, as it appears in a report, with its place there.
SELECT DISTINCT
    run_id,
    checked_at,
    {name: check_name, severity: severity, value: observed_value, threshold: threshold, passed: passed} AS entry,
    list_position(
        [
            'source_has_rows', 'valid_rows_exist', 'rejected_row_percentage', 'duplicate_row_percentage',
            'product_referential_integrity', 'date_referential_integrity', 'fact_row_reconciliation'
        ],
        check_name
    ) AS place
FROM check_history
