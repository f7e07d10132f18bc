-- uses: locations_mart, products_mart, supplies_mart, order_items_mart, orders_mart, customers_mart
SELECT 'stg_customers' AS model, 'view' AS kind, count(*) AS row_count FROM raw_customers
UNION ALL SELECT 'stg_orders', 'view', count(*) FROM raw_orders
UNION ALL SELECT 'stg_order_items', 'view', count(*) FROM raw_items
UNION ALL SELECT 'stg_locations', 'view', count(*) FROM raw_stores
UNION ALL SELECT 'stg_products', 'view', count(*) FROM raw_products
UNION ALL SELECT 'stg_supplies', 'view', count(*) FROM raw_supplies
UNION ALL SELECT 'locations', 'table', count(*) FROM locations_mart
UNION ALL SELECT 'products', 'table', count(*) FROM products_mart
UNION ALL SELECT 'supplies', 'table', count(*) FROM supplies_mart
UNION ALL SELECT 'order_items', 'table', count(*) FROM order_items_mart
UNION ALL SELECT 'orders', 'table', count(*) FROM orders_mart
UNION ALL SELECT 'customers', 'table', count(*) FROM customers_mart
