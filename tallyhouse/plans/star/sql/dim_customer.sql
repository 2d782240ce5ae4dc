-- uses: valid_sales
WITH ballots AS (
    SELECT customer_id, country, count(*) AS votes FROM valid_sales GROUP BY ALL HAVING customer_id NOTNULL
    UNION ALL
    VALUES (NULL, 'Unknown', 1)
)
SELECT
    rank() OVER (ORDER BY customer_id NULLS FIRST) - 1 AS customer_key,
    customer_id,
    first(country ORDER BY votes DESC, country) AS country
FROM ballots
GROUP BY customer_id
