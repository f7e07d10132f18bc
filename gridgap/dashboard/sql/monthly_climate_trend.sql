SELECT country_name, date_trunc('month', date)::DATE AS month, avg(max_temp_c) AS avg_temp,
       avg(solar_irradiance_wm2) AS avg_solar, ifnull(sum(precipitation_mm), 0) AS total_rain
FROM raw_climate
WHERE date IS NOT NULL
GROUP BY ALL
