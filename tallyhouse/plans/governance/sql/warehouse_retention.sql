-- uses: judged_lines, dim_invoice, deciding_customer_changes
WITH deleted AS (
    SELECT customer_id FROM deciding_customer_changes WHERE change_type = 'DELETE'
), lines AS (
    SELECT
        *,
        len(reasons) > 0 AS rejected,
        len(reasons) = 0 AND is_first_copy AS valid,
        invoice_ts >= '2010-07-01' IS NOT FALSE AS kept,
        customer_id NOTNULL AND customer_id NOT IN (FROM deleted) AS identified
    FROM judged_lines
    WHERE EXISTS (FROM dim_invoice)
), stored (table_name, kept, identified, amount) AS (
    SELECT 'raw.invoice_feed', kept, identified, NULL FROM lines
    UNION ALL SELECT 'staging.typed_sales', kept, identified, line_amount FROM lines
    UNION ALL SELECT 'quarantine.invalid_sales', kept, identified, line_amount FROM lines WHERE rejected
    UNION ALL SELECT 'quarantine.duplicate_sales', kept, identified, line_amount FROM lines WHERE NOT (rejected OR valid)
    UNION ALL
    SELECT unnest(['staging.valid_sales', 'warehouse.fact_sales', 'export']), kept, identified, line_amount
    FROM lines
    WHERE valid
    UNION ALL SELECT 'warehouse.dim_product', bool_or(kept), false, NULL FROM lines WHERE valid GROUP BY stock_code
    UNION ALL SELECT 'warehouse.dim_date', bool_or(kept), false, NULL FROM lines WHERE valid GROUP BY invoice_ts::DATE
    UNION ALL SELECT DISTINCT 'warehouse.dim_customer', true, false, NULL FROM lines
    UNION ALL
    SELECT 'warehouse.dim_customer', bool_or(kept AND identified), true, NULL
    FROM lines
    WHERE valid AND customer_id NOTNULL
    GROUP BY customer_id
    UNION ALL
    SELECT
        'warehouse.dim_invoice',
        invoice_no IN (SELECT invoice_no FROM lines WHERE valid AND kept),
        customer_id NOTNULL AND customer_id NOT IN (FROM deleted),
        NULL
    FROM dim_invoice
    UNION ALL
    SELECT 'cache.daily_sales_summary', bool_or(kept), false, sum(line_amount)
    FROM lines
    WHERE valid
    GROUP BY invoice_ts::DATE
)
SELECT
    table_name,
    count(kept) AS rows_before,
    count(*) FILTER (kept) AS rows_after,
    count(*) FILTER (kept AND identified) AS identified_rows,
    sum(amount) FILTER (kept) AS amount
FROM unnest([
    'raw.invoice_feed', 'staging.typed_sales', 'staging.valid_sales', 'quarantine.invalid_sales',
    'quarantine.duplicate_sales', 'warehouse.dim_product', 'warehouse.dim_customer', 'warehouse.dim_date',
    'warehouse.dim_invoice', 'warehouse.fact_sales', 'cache.daily_sales_summary', 'export'
]) AS _ (table_name)
LEFT JOIN stored USING (table_name)
GROUP BY ALL
