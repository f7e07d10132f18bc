SELECT *, count(*) OVER (PARTITION BY country_code, city, date) AS copies
FROM raw_climate
WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY country_code, city, date ORDER BY ingested_at DESC, id DESC) = 1
