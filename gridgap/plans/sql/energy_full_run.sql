-- uses: loaded_indicators, loaded_climate, loaded_displacement
WITH raw_indicators AS (FROM loaded_indicators),
raw_climate AS (FROM loaded_climate),
raw_displacement AS (FROM loaded_displacement),
forecasts AS (
    SELECT country_code, count(DISTINCT date) + 730 AS size, max(date) + 730 AS last_forecast_date
    FROM raw_climate
    GROUP BY ALL
)
SELECT country_code, country_name, year, electricity_access_pct, resilience_priority_score,
       deployment_priority_rank, priority_tier, advice_codes, ifnull(size, 0) AS forecast_rows,
       last_forecast_date
FROM (${advised_targets})
LEFT JOIN forecasts USING (country_code)
