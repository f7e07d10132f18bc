-- uses: monthly_climate_risk
WITH units AS (
    SELECT country_code, year, month, total_precipitation_mm AS rain,
           (avg_solar_irradiance * 10000000)::BIGINT AS sun,
           (avg_max_temp_c * 10000000)::BIGINT AS heat,
           (avg_wind_speed_ms * 10000000)::BIGINT AS wind
    FROM monthly_climate_risk
    WHERE year IS NOT NULL
)
SELECT country_code, year,
       ((sum(sun) // count(sun))::BIGINT * 0.0000001)::DECIMAL(22, 6) AS annual_avg_solar,
       ((sum(heat) // count(heat))::BIGINT * 0.0000001)::DECIMAL(22, 6) AS annual_avg_temp,
       sum(rain)::DECIMAL(18, 2) AS annual_precipitation,
       ((sum(wind) // count(wind))::BIGINT * 0.0000001)::DECIMAL(22, 6) AS annual_avg_wind,
       count(DISTINCT month)::INT AS months_recorded
FROM units
GROUP BY ALL
