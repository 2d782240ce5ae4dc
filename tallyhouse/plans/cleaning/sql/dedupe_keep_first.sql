-- uses: accepted_arrivals
SELECT * EXCLUDE (arrived_at, is_first_copy) FROM accepted_arrivals WHERE is_first_copy
