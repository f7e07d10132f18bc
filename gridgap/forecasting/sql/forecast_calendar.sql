-- uses: demand_series
WITH spans AS (
    SELECT country_code, first(country_name ORDER BY date, id) AS country_name, max(date) AS last_date
    FROM raw_climate
    WHERE date IS NOT NULL
    GROUP BY ALL
)
SELECT country_code, country_name, date AS forecast_date, true AS is_historical,
       demand_index AS observed_demand_index
FROM demand_series
JOIN spans USING (country_code)
UNION ALL
SELECT country_code, country_name, last_date + unnest(range(1, 731))::INT, false, NULL
FROM spans
