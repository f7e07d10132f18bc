-- uses: demand_series
WITH timed AS (
    SELECT *, (date - min(date) OVER (PARTITION BY country_code)) / 365.25::DOUBLE AS years FROM demand_series
), lines AS (
    SELECT country_code, count(*)::INT AS date_count, min(date) AS first_date, max(date) AS last_date,
           if(count(*) > 1, regr_slope(demand_index, years), 0) AS slope_per_year,
           avg(demand_index) - slope_per_year * avg(years) AS intercept
    FROM timed
    GROUP BY country_code
)
SELECT lines.*,
       sqrt(avg(if(date_count > 2, demand_index - intercept - slope_per_year * years, 0) ** 2)) AS rmse
FROM lines
JOIN timed USING (country_code)
GROUP BY ALL
