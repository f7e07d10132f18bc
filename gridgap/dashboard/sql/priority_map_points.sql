-- uses: deployment_targets
SELECT country_code, country_name, iso3, lat, lon, electricity_access_pct, resilience_priority_score,
       deployment_priority_rank, priority_tier,
       CASE priority_tier WHEN 'CRITICAL' THEN '#d62728' WHEN 'HIGH' THEN '#ff7f0e'
                          WHEN 'MEDIUM' THEN '#2ca02c' WHEN 'LOW' THEN '#1f77b4' END AS tier_color
FROM deployment_targets
LEFT JOIN countries ON code = country_code
