SELECT id, country_code, city, date, max_temp_c, avg(max_temp_c) OVER peers AS usual_temp_c,
       (max_temp_c - usual_temp_c) / nullif(stddev_samp(max_temp_c) OVER peers, 0) AS z_score
FROM raw_climate
WHERE date IS NOT NULL AND max_temp_c IS NOT NULL
WINDOW peers AS (PARTITION BY country_code, city, month(date))
QUALIFY count(*) OVER peers >= 30 AND abs(z_score) > 4
