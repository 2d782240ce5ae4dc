SELECT DISTINCT * REPLACE (upper(replace(trim(invoice_no, ' '), 'ß', 'ss')) AS invoice_no)
FROM control_totals
WHERE trim(invoice_no, ' ') <> ''
