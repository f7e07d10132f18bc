WITH versions AS (SELECT *, count(*) AS copies FROM raw_orders GROUP BY ALL),
judged AS (
    SELECT *, nullif(concat_ws(
               ',',
               CASE WHEN id IS NULL THEN 'null_id' END,
               CASE WHEN count(id) OVER (PARTITION BY id) > 1 THEN 'conflicting_id' END,
               CASE WHEN customer IS NOT NULL AND NOT EXISTS (FROM raw_customers AS c WHERE c.id = customer)
                    THEN 'unknown_customer' END,
               CASE WHEN order_total <> subtotal + tax_paid THEN 'total_mismatch' END
           ), '') AS reasons
    FROM versions
)
SELECT *, reasons IS NOT NULL AS is_quarantined FROM judged
