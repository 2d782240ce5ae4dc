-- uses: warehouse_inspection
SELECT first_ts, last_ts FROM warehouse_inspection
