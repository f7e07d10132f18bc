SELECT country_code, city, lag(date) OVER (PARTITION BY country_code, city ORDER BY date) + 1 AS gap_start,
       date - 1 AS gap_end, (date - gap_start)::INT AS missing_days
FROM raw_climate
WHERE date IS NOT NULL
QUALIFY missing_days > 0
