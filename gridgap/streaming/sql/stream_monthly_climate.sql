-- uses: monthly_climate_risk
SELECT * FROM monthly_climate_risk WHERE year IS NOT NULL
