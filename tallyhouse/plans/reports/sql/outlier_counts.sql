-- uses: warehouse_inspection
SELECT quantity_outliers, price_outliers FROM warehouse_inspection
