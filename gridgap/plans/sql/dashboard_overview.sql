-- uses: loaded_indicators, loaded_climate, loaded_displacement
-- Without the free text of the advice.
WITH raw_indicators AS (FROM loaded_indicators),
raw_climate AS (FROM loaded_climate),
raw_displacement AS (FROM loaded_displacement),
dates AS (SELECT country_code, count(DISTINCT date) + 730 AS n_dates FROM raw_climate GROUP BY ALL),
months AS (SELECT country_name, count(DISTINCT date_trunc('month', date)) AS n_months FROM raw_climate GROUP BY ALL)
SELECT country_code, country_name, deployment_priority_rank, iso3, tier_color,
       title, access_label, score_label, displaced_label, advice_codes,
       format('{} / {}', count_if(priority_tier IN ('CRITICAL', 'HIGH')) OVER (), count(*) OVER ()) AS urgent_label,
       if(row_number() OVER (ORDER BY deployment_priority_rank, country_code) <= 3, ifnull(n_dates, 0), 0)
           AS compared_rows,
       ifnull(n_months, 0) AS trend_months
FROM (${priority_map_points})
JOIN (${recommendation_cards}) USING (country_code)
JOIN (SELECT country_code, advice_codes FROM (${advised_targets})) USING (country_code)
LEFT JOIN dates USING (country_code)
LEFT JOIN months USING (country_name)
