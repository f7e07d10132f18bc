-- uses: staged_order_items, staged_orders, products_mart, supplies_mart
SELECT line.*, order_date, product_name, product_price, is_food_item, is_drink_item,
       (SELECT sum(supply_cost) FROM supplies_mart WHERE product_id = line.product_id)::DECIMAL(26, 2)
           AS supply_cost
FROM staged_order_items AS line
LEFT JOIN staged_orders USING (order_id)
LEFT JOIN products_mart USING (product_id)
