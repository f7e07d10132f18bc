SELECT * RENAME (id AS order_item_id, sku AS product_id) FROM raw_items
