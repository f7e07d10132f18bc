-- uses: order_items_mart
SELECT * FROM order_items_mart WHERE order_id IN (SELECT id FROM raw_orders)
