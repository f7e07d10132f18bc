SELECT type AS product_type, count(DISTINCT raw_products.sku) AS product_count,
       count(raw_items.sku) AS line_count
FROM raw_products
LEFT JOIN raw_items ON raw_items.sku = raw_products.sku
WHERE type NOT IN ('jaffle', 'beverage')
GROUP BY ALL
