-- uses: order_items_mart
SELECT product_id, date_trunc('month', order_date)::DATE AS month, product_name, count(*) AS units,
       sum(product_price)::DECIMAL(26, 2) AS revenue, sum(supply_cost)::DECIMAL(26, 2) AS supply_cost,
       sum(product_price - supply_cost)::DECIMAL(26, 2) AS margin
FROM order_items_mart
WHERE order_date IS NOT NULL AND product_price IS NOT NULL
GROUP BY ALL
