-- uses: backfilled_targets
WITH needs AS (
    SELECT *, population * (100 - electricity_access_pct) / 100 AS unserved FROM backfilled_targets
)
SELECT priority_tier, count(*) AS country_count, ifnull(sum(population), 0) AS population,
       ifnull(sum(unserved), 0) AS people_without_access,
       ifnull(sum(total_displaced), 0)::BIGINT AS total_displaced,
       count(*) - count(unserved) AS unknown_count,
       people_without_access / (SELECT nullif(sum(unserved), 0) FROM needs) AS share_of_unserved
FROM needs
GROUP BY priority_tier
