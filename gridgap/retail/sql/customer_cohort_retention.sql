WITH visits AS (
    SELECT customer, date_trunc('month', min(ordered_at) OVER (PARTITION BY customer))::DATE AS cohort_month,
           date_diff('month', cohort_month, ordered_at::DATE)::INT AS months_since
    FROM raw_orders
    WHERE ordered_at IS NOT NULL AND customer IN (SELECT id FROM raw_customers)
), sizes AS (
    SELECT cohort_month, count(DISTINCT customer) AS cohort_size FROM visits GROUP BY ALL
)
SELECT cohort_month, months_since, count(DISTINCT customer) AS active_customers, cohort_size,
       active_customers / cohort_size AS retention
FROM visits
JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
