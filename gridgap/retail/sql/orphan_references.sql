WITH dangling(link, key_value) AS (
    SELECT 'item_order', order_id FROM raw_items ANTI JOIN raw_orders ON order_id = raw_orders.id
    UNION ALL
    SELECT 'order_customer', customer FROM raw_orders ANTI JOIN raw_customers ON customer = raw_customers.id
    UNION ALL
    SELECT 'item_product', sku FROM raw_items ANTI JOIN raw_products USING (sku)
    UNION ALL
    SELECT 'order_store', store_id FROM raw_orders ANTI JOIN raw_stores ON store_id = raw_stores.id
)
SELECT *, count(*) AS row_count FROM dangling WHERE key_value IS NOT NULL GROUP BY ALL
