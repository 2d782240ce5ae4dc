-- uses: typed_customer_changes, valid_sales
WITH RECURSIVE links AS (
    SELECT DISTINCT unnest([customer_id, same_as]) AS one, unnest([same_as, customer_id]) AS other
    FROM typed_customer_changes
), spent AS (
    SELECT customer_id, sum(line_amount) AS amount
    FROM (SELECT customer_id, line_amount FROM valid_sales UNION ALL SELECT one, 0 FROM links)
    WHERE customer_id NOTNULL
    GROUP BY ALL
), smallest (customer_id, master_id) USING KEY (customer_id) AS (
    SELECT customer_id, customer_id FROM spent
    UNION ALL
    SELECT other, min(smallest.master_id)
    FROM smallest
    JOIN links ON one = smallest.customer_id
    JOIN recurring.smallest AS known ON known.customer_id = other AND smallest.master_id < known.master_id
    GROUP BY other
)
SELECT customer_id, master_id, count(*) OVER buyer AS accounts, sum(amount) OVER buyer AS group_net_sales
FROM smallest
NATURAL JOIN spent
WINDOW buyer AS (PARTITION BY master_id)
