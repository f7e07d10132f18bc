-- uses: backfilled_targets
-- The stored recommendations without their free text.
SELECT * EXCLUDE (donor_year) REPLACE (
           annual_avg_solar::DOUBLE AS annual_avg_solar,
           annual_avg_temp::DOUBLE AS annual_avg_temp,
           annual_precipitation::DOUBLE AS annual_precipitation,
           displacement_rate_pct::DOUBLE AS displacement_rate_pct,
           energy_vulnerability_score::DOUBLE AS energy_vulnerability_score,
           climate_stress_score::DOUBLE AS climate_stress_score,
           displacement_pressure_score::DOUBLE AS displacement_pressure_score,
           solar_opportunity_score::DOUBLE AS solar_opportunity_score,
           resilience_priority_score::DOUBLE AS resilience_priority_score
       ),
       concat_ws(
           ',',
           CASE priority_tier WHEN 'CRITICAL' THEN 'deploy_now' WHEN 'HIGH' THEN 'accelerate'
                              WHEN 'MEDIUM' THEN 'plan_expansion' ELSE 'maintain' END,
           CASE WHEN annual_avg_solar > 200 THEN 'solar_strong'
                WHEN annual_avg_solar > 150 THEN 'solar_moderate' ELSE 'solar_hybrid' END,
           CASE WHEN electricity_access_pct >= 60 THEN 'coverage_moderate'
                WHEN electricity_access_pct >= 30 THEN 'gap_significant' ELSE 'gap_critical' END,
           CASE WHEN total_displaced > 500000 THEN 'camps_first'
                WHEN total_displaced > 100000 THEN 'camps_included' END,
           CASE WHEN poverty_rate > 40 THEN 'subsidise_tariffs' END,
           CASE WHEN annual_avg_temp > 30 THEN 'cooling_demand' END
       ) AS advice_codes
FROM backfilled_targets
