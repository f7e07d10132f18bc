-- uses: deployment_targets, resilience_scores
WITH figures AS (
    SELECT ifnull(sum(population), 0) AS total_population,
           (SELECT avg(electricity_access_pct) FROM resilience_scores) AS avg_electricity_access,
           ifnull(sum(total_displaced), 0)::BIGINT AS total_displaced,
           count(*) FILTER (resilience_priority_score >= 50) AS urgent_count,
           count(*) AS country_count
    FROM deployment_targets
)
SELECT *, printf('%.1fM', total_population / 1e6) AS population_label,
       ifnull(printf('%.1f%%', avg_electricity_access), 'N/A') AS access_label,
       printf('%.2fM', total_displaced / 1e6) AS displaced_label,
       urgent_count || ' / ' || country_count AS urgent_label
FROM figures
