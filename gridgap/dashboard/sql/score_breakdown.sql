-- uses: deployment_targets
SELECT country_code, country_name,
       unnest(['Energy Vulnerability', 'Climate Stress', 'Displacement Pressure', 'Solar Opportunity'])
           AS component,
       unnest([energy_vulnerability_score, climate_stress_score, displacement_pressure_score,
               solar_opportunity_score]) AS score
FROM deployment_targets
