-- uses: valid_sales
SELECT * FROM valid_sales WHERE transaction_type = 'SALE'
