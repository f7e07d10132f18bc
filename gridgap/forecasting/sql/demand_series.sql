-- uses: daily_demand_index
SELECT country_code, date, avg(demand_index) AS demand_index
FROM daily_demand_index
WHERE date IS NOT NULL
GROUP BY ALL
