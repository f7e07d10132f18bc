-- uses: kept_orders, kept_supplies
WITH raw_customers AS (FROM kept_customers),
raw_orders AS (FROM kept_orders),
raw_items AS (FROM uniquely_keyed_items WHERE order_id IN (SELECT id FROM kept_orders)),
raw_supplies AS (FROM kept_supplies)
SELECT order_id, customer_id, location_id, order_date, order_total, order_cost, order_items_subtotal,
       count_order_items, customer_order_number, lifetime_spend, customer_type
FROM (${orders_mart})
LEFT JOIN (${customers_mart}) USING (customer_id)
