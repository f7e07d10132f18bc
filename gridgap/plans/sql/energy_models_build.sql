-- uses: energy_access_panel, monthly_climate_risk, displacement_rates, resilience_scores, deployment_targets
WITH all_rows AS (
    SELECT 'energy_access_panel' AS model, country_code, year FROM energy_access_panel
    UNION ALL SELECT 'monthly_climate_risk', country_code, year FROM monthly_climate_risk
    UNION ALL SELECT 'displacement_rates', country_code, year FROM displacement_rates
    UNION ALL SELECT 'resilience_scores', country_code, year FROM resilience_scores
    UNION ALL SELECT 'deployment_targets', country_code, year FROM deployment_targets
)
SELECT model, count(all_rows.model) AS row_count, count(DISTINCT country_code) AS country_count,
       min(year) AS first_year, max(year) AS last_year
FROM unnest(['energy_access_panel', 'monthly_climate_risk', 'displacement_rates', 'resilience_scores',
             'deployment_targets']) AS models(model)
LEFT JOIN all_rows USING (model)
GROUP BY ALL
