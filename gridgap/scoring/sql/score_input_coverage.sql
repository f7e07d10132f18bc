-- uses: deployment_targets, backfilled_targets, annual_climate
SELECT country_code, year, target.deployment_priority_rank,
       concat_ws(
           ',',
           CASE WHEN target.electricity_access_pct IS NULL THEN 'access' END,
           CASE WHEN target.annual_avg_temp IS NULL THEN 'temperature' END,
           CASE WHEN target.annual_precipitation IS NULL THEN 'rain' END,
           CASE WHEN target.displacement_rate_pct IS NULL THEN 'displacement' END,
           CASE WHEN target.annual_avg_solar IS NULL THEN 'solar' END
       ) AS defaulted_inputs,
       ifnull(months_recorded, 0) AS months_recorded,
       (0.4 * (100 - ifnull(filled.electricity_access_pct, 0)::VARCHAR::DECIMAL(34, 18))::DECIMAL(18, 2)
        + 0.3 * target.climate_stress_score + 0.2 * target.displacement_pressure_score
        + 0.1 * (100 - target.solar_opportunity_score))::DECIMAL(18, 2) AS backfilled_score,
       (rank() OVER (ORDER BY backfilled_score DESC))::INT AS backfilled_rank
FROM deployment_targets AS target
JOIN backfilled_targets AS filled USING (country_code, year)
LEFT JOIN annual_climate USING (country_code, year)
