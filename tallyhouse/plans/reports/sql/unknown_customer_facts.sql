-- uses: warehouse_inspection
SELECT unknown_customer_facts FROM warehouse_inspection
