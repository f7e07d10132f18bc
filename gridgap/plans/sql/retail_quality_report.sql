-- uses: locations_mart, products_mart, supplies_mart, order_items_mart, orders_mart, customers_mart
WITH model_keys(model, subject, ids) AS (
    SELECT 'stg_customers', 'customer_id', list(customer_id) FROM staged_customers
    UNION ALL SELECT 'stg_orders', 'order_id', list(order_id) FROM staged_orders
    UNION ALL SELECT 'stg_order_items', 'order_item_id', list(order_item_id) FROM staged_order_items
    UNION ALL SELECT 'stg_locations', 'location_id', list(location_id) FROM locations_mart
    UNION ALL SELECT 'stg_products', 'product_id', list(product_id) FROM products_mart
    UNION ALL SELECT 'stg_supplies', 'supply_uuid', list(supply_uuid) FROM supplies_mart
    UNION ALL SELECT 'customers', 'customer_id', list(customer_id) FROM customers_mart
    UNION ALL SELECT 'orders', 'order_id', list(order_id) FROM orders_mart
    UNION ALL SELECT 'order_items', 'order_item_id', list(order_item_id) FROM order_items_mart
), results(model, subject, check_name, failures) AS (
    SELECT model, subject, 'not_null', ifnull(len(ids) - list_count(ids), 0) FROM model_keys
    UNION ALL
    SELECT model, subject, 'unique',
           ifnull(len(list_filter(map_values(list_histogram(ids)), lambda copies: copies > 1)), 0)
    FROM model_keys
    UNION ALL
    SELECT 'stg_order_items', 'order_id', 'not_null', count(*) FROM staged_order_items WHERE order_id IS NULL
    UNION ALL
    SELECT 'stg_order_items', 'order_id', 'relationships', count(order_id)
    FROM staged_order_items ANTI JOIN staged_orders USING (order_id)
    UNION ALL
    SELECT 'order_items', 'order_id', 'relationships', count(order_id)
    FROM order_items_mart ANTI JOIN orders_mart USING (order_id)
    UNION ALL
    SELECT 'orders', 'customer_id', 'relationships', count(customer_id)
    FROM orders_mart ANTI JOIN staged_customers USING (customer_id)
    UNION ALL
    SELECT 'customers', 'customer_type', 'accepted_values', count(DISTINCT customer_type)
    FROM customers_mart WHERE customer_type NOT IN ('new', 'returning')
    UNION ALL
    SELECT 'stg_orders', 'order_total', 'expression', count(*)
    FROM staged_orders WHERE order_total <> subtotal + tax_paid
    UNION ALL
    SELECT 'orders', 'order_total', 'expression', count(*)
    FROM orders_mart WHERE order_total <> subtotal + tax_paid
    UNION ALL
    SELECT 'orders', 'order_items_subtotal', 'expression', count(*)
    FROM orders_mart WHERE order_items_subtotal <> subtotal
    UNION ALL
    SELECT 'customers', 'lifetime_spend', 'expression', count(*)
    FROM customers_mart WHERE lifetime_spend <> lifetime_spend_pretax + lifetime_tax_paid
)
SELECT *, if(failures = 0, 'pass', 'fail') AS status FROM results
