SELECT country_code, city, count(solar_irradiance_wm2) AS readings,
       avg((solar_irradiance_wm2 <= 50)::INT) AS low_share, max(solar_irradiance_wm2) AS max_solar,
       avg(solar_irradiance_wm2) AS mean_solar, mean_solar / 0.0864 AS converted_mean_solar
FROM raw_climate
GROUP BY country_code, city
HAVING low_share >= 0.9
