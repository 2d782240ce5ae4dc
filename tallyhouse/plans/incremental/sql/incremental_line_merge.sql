-- uses: accepted_arrivals
SELECT
    * EXCLUDE (arrived_at, is_first_copy),
    min(arrived_at) OVER line_key AS first_arrived_at,
    arrived_at AS last_arrived_at
FROM accepted_arrivals
WINDOW line_key AS (PARTITION BY invoice_no, stock_code, invoice_ts)
QUALIFY rank() OVER (line_key ORDER BY arrived_at DESC, source_row_number DESC) = 1
