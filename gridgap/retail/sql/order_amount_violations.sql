-- uses: orders_mart
WITH sides AS (
    SELECT unnest(['total', 'lines']) AS rule_name, order_id, order_date,
           unnest([order_total, subtotal])::DECIMAL(26, 2) AS stated,
           unnest([subtotal + tax_paid, order_items_subtotal])::DECIMAL(26, 2) AS computed
    FROM orders_mart
)
SELECT *, (stated - computed)::DECIMAL(26, 2) AS difference FROM sides WHERE stated <> computed
