-- uses: valid_sales
SELECT source_row_number, unit_price, price_outlier FROM valid_sales
