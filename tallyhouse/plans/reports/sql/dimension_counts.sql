-- uses: warehouse_inspection
SELECT products, customers, invoices, dates FROM warehouse_inspection
