-- uses: deployment_targets
SELECT country_code, country_name, year, COLUMNS('_score$'), deployment_priority_rank, priority_tier
FROM deployment_targets
