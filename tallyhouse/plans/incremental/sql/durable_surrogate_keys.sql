-- uses: accepted_arrivals
WITH sightings AS (
    SELECT
        stock_code,
        CASE
            WHEN arrived_at < TIMESTAMPTZ '2011-01-01 00:00:00+00' THEN 1
            WHEN arrived_at < TIMESTAMPTZ '2011-10-01 00:00:00+00' THEN 2
            ELSE 3
        END AS number
    FROM accepted_arrivals
)
SELECT
    stock_code,
    rank() OVER (ORDER BY min(number), stock_code) AS product_key,
    min(number) AS first_load,
    max(number) AS last_load
FROM sightings
GROUP BY stock_code
