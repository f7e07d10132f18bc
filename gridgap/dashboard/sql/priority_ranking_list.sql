-- uses: priority_map_points
SELECT country_code, country_name, deployment_priority_rank, priority_tier, tier_color,
       ifnull(printf('%.1f%%', electricity_access_pct), 'N/A') AS access_label,
       resilience_priority_score::VARCHAR AS score_label
FROM priority_map_points
