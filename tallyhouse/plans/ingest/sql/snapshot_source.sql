SELECT * EXCLUDE (arrived_at) FROM invoice_feed
