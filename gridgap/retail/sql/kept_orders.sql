-- uses: uniquely_keyed_items, kept_customers
WITH keyed AS (FROM (SELECT DISTINCT * FROM raw_orders) QUALIFY count(id) OVER (PARTITION BY id) = 1),
lines AS (
    SELECT order_id AS id, sum(price) AS line_sum FROM uniquely_keyed_items JOIN raw_products USING (sku) GROUP BY 1
)
SELECT keyed.*
FROM keyed
LEFT JOIN lines USING (id)
WHERE order_total = subtotal + tax_paid AND subtotal = ifnull(line_sum, subtotal)
  AND (customer IS NULL OR customer IN (SELECT id FROM kept_customers))
