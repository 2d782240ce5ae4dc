-- uses: valid_sales, dim_date
SELECT source_row_number, date_key, year AS partition_year, month AS partition_month
FROM valid_sales
JOIN dim_date ON full_date = invoice_ts::DATE
