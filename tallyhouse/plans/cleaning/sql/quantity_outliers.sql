-- uses: valid_sales
SELECT source_row_number, quantity, quantity_outlier FROM valid_sales
