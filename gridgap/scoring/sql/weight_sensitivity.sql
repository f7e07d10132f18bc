-- uses: deployment_targets
WITH trials AS (
    SELECT country_code, deployment_priority_rank,
           (0.1 * (a * energy_vulnerability_score + b * climate_stress_score + c * displacement_pressure_score
                   + (10 - a - b - c) * (100 - solar_opportunity_score)))::DECIMAL(18, 2) AS score,
           (rank() OVER (PARTITION BY a, b, c ORDER BY score DESC))::INT AS place
    FROM deployment_targets, range(1, 8) AS t1(a), range(1, 8) AS t2(b), range(1, 8) AS t3(c)
    WHERE a + b + c < 10
)
SELECT country_code, deployment_priority_rank, min(place) AS best_rank, max(place) AS worst_rank,
       min(score) AS min_score, max(score) AS max_score,
       (count(*) FILTER (score >= 50))::INT AS urgent_weightings
FROM trials
GROUP BY ALL
