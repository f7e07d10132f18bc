SELECT store_id AS location_id, ordered_at::DATE AS order_date, name AS location_name,
       count(*) AS order_count, sum(subtotal * 0.01)::DECIMAL(26, 2) AS revenue_pretax,
       sum(tax_paid * 0.01)::DECIMAL(26, 2) AS tax_paid, sum(order_total * 0.01)::DECIMAL(26, 2) AS revenue
FROM (SELECT DISTINCT * FROM raw_orders WHERE store_id IS NOT NULL AND ordered_at IS NOT NULL)
LEFT JOIN raw_stores ON raw_stores.id = store_id
GROUP BY ALL
