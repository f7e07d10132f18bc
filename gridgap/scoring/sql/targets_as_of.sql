WITH present AS (${deployment_targets}),
earlier AS (
    WITH raw_indicators AS (FROM raw_indicators WHERE ingested_at < '2025-07-01'),
         raw_climate AS (FROM raw_climate WHERE ingested_at < '2025-07-01'),
         raw_displacement AS (FROM raw_displacement WHERE ingested_at < '2025-07-01')
    FROM (${deployment_targets})
)
SELECT country_code,
       earlier.year AS year_then, earlier.resilience_priority_score AS score_then,
       earlier.deployment_priority_rank AS rank_then, earlier.priority_tier AS tier_then,
       present.year AS year_now, present.resilience_priority_score AS score_now,
       present.deployment_priority_rank AS rank_now, present.priority_tier AS tier_now,
       rank_then - rank_now AS places_gained
FROM present
LEFT JOIN earlier USING (country_code)
