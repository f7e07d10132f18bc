SELECT id, country_code, city, date,
       1.5 * ifnull(max_temp_c, avg(max_temp_c) OVER ())
       + 0.3 * (100 - least(greatest(solar_irradiance_wm2, 0), 100))
       + 0.2 * (50 - least(greatest(precipitation_mm, 0), 50)) AS demand_index
FROM raw_climate
