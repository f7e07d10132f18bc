-- uses: staged_customers
WITH lifetimes AS (
    SELECT customer AS customer_id, count(DISTINCT id) AS count_lifetime_orders,
           min(ordered_at)::DATE AS first_order_date, max(ordered_at)::DATE AS last_order_date,
           sum(subtotal * 0.01)::DECIMAL(26, 2) AS lifetime_spend_pretax,
           sum(tax_paid * 0.01)::DECIMAL(26, 2) AS lifetime_tax_paid,
           sum(order_total * 0.01)::DECIMAL(26, 2) AS lifetime_spend
    FROM raw_orders
    GROUP BY ALL
)
SELECT *, if(count_lifetime_orders > 1, 'returning', 'new') AS customer_type
FROM staged_customers
LEFT JOIN lifetimes USING (customer_id)
