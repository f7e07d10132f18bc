WITH all_rows AS (
    SELECT 'raw_customers' AS table_name, id, to_json(raw_customers) AS content FROM raw_customers
    UNION ALL SELECT 'raw_orders', id, to_json(raw_orders) FROM raw_orders
    UNION ALL SELECT 'raw_items', id, to_json(raw_items) FROM raw_items
)
SELECT table_name, id AS key_value, count(*) AS row_count, count(DISTINCT content) AS version_count
FROM all_rows
WHERE id IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
