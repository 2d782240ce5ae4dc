-- uses: deciding_customer_changes
SELECT customer_id, country, segment, effective_at, change_id
FROM deciding_customer_changes
WHERE change_type <> 'DELETE'
