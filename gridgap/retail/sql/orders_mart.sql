-- uses: staged_orders, order_items_mart
WITH lines AS (
    SELECT order_id, sum(supply_cost)::DECIMAL(26, 2) AS order_cost,
           sum(product_price)::DECIMAL(26, 2) AS order_items_subtotal,
           count(*) FILTER (is_food_item) AS count_food_items,
           count(*) FILTER (is_drink_item) AS count_drink_items,
           count(order_item_id) AS count_order_items,
           count_food_items > 0 AS is_food_order, count_drink_items > 0 AS is_drink_order
    FROM order_items_mart
    GROUP BY order_id
)
SELECT *, (row_number() OVER history)::INT AS customer_order_number
FROM staged_orders
LEFT JOIN lines USING (order_id)
WINDOW history AS (
    PARTITION BY customer_id ORDER BY order_date, order_id, location_id, subtotal, tax_paid, order_total
)
