-- uses: deployment_targets, resilience_scores
WITH donor AS (
    SELECT DISTINCT ON (country_code) *
    FROM resilience_scores
    WHERE electricity_access_pct IS NOT NULL
    ORDER BY year DESC
)
SELECT target.* REPLACE (
           ifnull(target.electricity_access_pct, donor.electricity_access_pct) AS electricity_access_pct,
           ifnull(target.poverty_rate, donor.poverty_rate) AS poverty_rate,
           ifnull(target.population, donor.population) AS population,
           ifnull(target.gdp_per_capita, donor.gdp_per_capita) AS gdp_per_capita
       ),
       donor.year AS donor_year
FROM deployment_targets AS target
LEFT JOIN donor USING (country_code)
