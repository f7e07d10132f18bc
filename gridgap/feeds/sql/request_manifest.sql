SELECT 'indicator' AS feed, code AS country_code, name AS country_name, NULL::VARCHAR AS city, indicator_code,
       format('https://indicators.invalid/country/{}/indicator/{}?format=json&mrv=10&per_page=10',
              code, indicator_code) AS url
FROM countries,
     unnest(['EG.ELC.ACCS.ZS', 'SI.POV.DDAY', 'SP.POP.TOTL', 'NY.GDP.PCAP.CD']) AS wanted(indicator_code)
UNION ALL
SELECT 'weather', code, name, city, NULL,
       format('https://weather.invalid/archive?latitude={:.4f}&longitude={:.4f}', lat, lon)
       || '&start_date=2022-01-01&end_date=2026-06-05'
       || '&daily=shortwave_radiation_sum,temperature_2m_max,precipitation_sum,wind_speed_10m_max'
       || '&timezone=Africa%2FNairobi'
FROM weather_sites
UNION ALL
SELECT 'displacement', code, name, NULL, NULL,
       'https://displacement.invalid/population/?limit=100&yearFrom=2010&yearTo=2024&coa=' || iso3
FROM countries
