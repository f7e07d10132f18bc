-- uses: energy_access_panel, monthly_climate_risk, displacement_rates, resilience_scores, deployment_targets
WITH null_counts AS (
    SELECT 'energy_access_panel' AS model,
           count(*) - count(COLUMNS(['country_code', 'year', 'electricity_access_pct']))
    FROM energy_access_panel
    UNION ALL BY NAME
    SELECT 'monthly_climate_risk' AS model, count(*) - count(COLUMNS(['country_code', 'year']))
    FROM monthly_climate_risk
    UNION ALL BY NAME
    SELECT 'displacement_rates' AS model, count(*) - count(COLUMNS(['country_code', 'year']))
    FROM displacement_rates
    UNION ALL BY NAME
    SELECT 'resilience_scores' AS model,
           count(*) - count(COLUMNS(['country_code', 'year', 'resilience_priority_score']))
    FROM resilience_scores
    UNION ALL BY NAME
    SELECT 'deployment_targets' AS model,
           count(*) - count(COLUMNS(['country_code', 'deployment_priority_rank']))
    FROM deployment_targets
), results AS (
    SELECT model, column_name, 'not_null' AS check_name, failures
    FROM (UNPIVOT null_counts ON COLUMNS(* EXCLUDE (model)) INTO NAME column_name VALUE failures)
    UNION ALL
    SELECT 'deployment_targets', 'country_code', 'unique', count(country_code)
    FROM (SELECT country_code FROM deployment_targets GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'deployment_targets', 'priority_tier', 'accepted_values', count(DISTINCT priority_tier)
    FROM deployment_targets
    WHERE priority_tier NOT IN ('CRITICAL', 'HIGH', 'MEDIUM', 'LOW')
)
SELECT model, column_name, check_name,
       if(column_name = 'electricity_access_pct', 'warn', 'error') AS severity, failures,
       if(failures = 0, 'pass', if(severity = 'warn', 'warn', 'fail')) AS status,
       bool_or(status = 'fail') OVER () AS run_blocked
FROM results
