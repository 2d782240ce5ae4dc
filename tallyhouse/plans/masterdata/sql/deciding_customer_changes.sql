-- uses: typed_customer_changes
SELECT DISTINCT ON (customer_id) *
FROM typed_customer_changes
WHERE customer_id NOTNULL AND effective_at NOTNULL
ORDER BY effective_at DESC, recorded_at DESC, change_id DESC
