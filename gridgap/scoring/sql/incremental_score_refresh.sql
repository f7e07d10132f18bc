WITH present AS (${resilience_scores}),
earlier AS (
    WITH raw_indicators AS (FROM raw_indicators WHERE ingested_at < '2026-01-01'),
         raw_climate AS (FROM raw_climate WHERE ingested_at < '2026-01-01'),
         raw_displacement AS (FROM raw_displacement WHERE ingested_at < '2026-01-01')
    SELECT country_code, year, resilience_priority_score AS previous_score FROM (${resilience_scores})
)
SELECT country_code, country_name, year, resilience_priority_score, previous_score,
       CASE WHEN previous_score IS NULL THEN 'inserted'
            WHEN previous_score = resilience_priority_score THEN 'unchanged' ELSE 'rescored' END AS change_type
FROM present
LEFT JOIN earlier USING (country_code, year)
