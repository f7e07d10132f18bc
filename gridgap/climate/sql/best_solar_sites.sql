-- uses: climate_table_deduplication, deployment_targets
WITH readings AS (
    SELECT *, replace(solar_irradiance_wm2::VARCHAR::DECIMAL(34, 18)::VARCHAR, '.', '')::HUGEINT AS sun
    FROM climate_table_deduplication
), sites AS (
    SELECT country_code, city, count(sun) AS day_count,
           ((sum(sun) // count(sun) // 1e15::BIGINT)::BIGINT * 0.001)::DECIMAL(18, 2) AS mean_solar
    FROM readings
    GROUP BY ALL
)
SELECT country_code, priority_tier,
       (row_number() OVER (PARTITION BY country_code ORDER BY mean_solar DESC, city))::INT AS site_rank,
       city, mean_solar, day_count
FROM sites
JOIN deployment_targets USING (country_code)
WHERE day_count >= 365 AND priority_tier IN ('CRITICAL', 'HIGH')
QUALIFY site_rank <= 3
