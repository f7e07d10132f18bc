-- uses: backfilled_targets
SELECT country_code, format('#{} {} — {}', deployment_priority_rank, country_name, priority_tier) AS title,
       ifnull(printf('%.1f%%', electricity_access_pct), 'N/A') AS access_label,
       resilience_priority_score::VARCHAR AS score_label,
       if(total_displaced <> 0, printf('%,d', total_displaced), 'N/A') AS displaced_label
FROM backfilled_targets
