-- uses: energy_access_panel, annual_climate, displacement_rates
WITH newest_names AS (
    SELECT DISTINCT ON (country_code, year) country_code, country_name, year
    FROM raw_indicators
    WHERE indicator_code IN ('EG.ELC.ACCS.ZS', 'SI.POV.DDAY', 'SP.POP.TOTL', 'NY.GDP.PCAP.CD')
    ORDER BY ingested_at DESC, id DESC
), merged AS (
    SELECT country_code, year, max(COLUMNS(* EXCLUDE (country_code, country_name, year)))
    FROM energy_access_panel
    GROUP BY ALL
), most_displaced AS (
    SELECT DISTINCT ON (country_code, year) country_code, year, total_displaced, displacement_rate_pct
    FROM displacement_rates
    ORDER BY total_displaced DESC
)
SELECT * EXCLUDE (months_recorded)
FROM newest_names
JOIN merged USING (country_code, year)
LEFT JOIN annual_climate USING (country_code, year)
LEFT JOIN most_displaced USING (country_code, year)
