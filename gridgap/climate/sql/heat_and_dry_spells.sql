-- uses: climate_table_deduplication
-- The days of one spell share the date that is left after counting back the qualifying days so far.
WITH days AS (
    SELECT country_code, city, year(date)::INT AS year,
           CASE WHEN max_temp_c > 30 THEN date - (count_if(max_temp_c > 30) OVER so_far)::INT END AS hot,
           CASE WHEN precipitation_mm < 1 THEN date - (count_if(precipitation_mm < 1) OVER so_far)::INT END
               AS dry
    FROM climate_table_deduplication
    WINDOW so_far AS (PARTITION BY country_code, city ORDER BY date)
)
SELECT country_code, city, year, count(*)::INT AS days_observed,
       count(hot)::INT AS hot_days, count(dry)::INT AS dry_days,
       ifnull(list_max(map_values(histogram(hot))), 0)::INT AS longest_hot_spell,
       ifnull(list_max(map_values(histogram(dry))), 0)::INT AS longest_dry_spell
FROM days
GROUP BY ALL
