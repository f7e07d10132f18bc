-- uses: ingest_weather_feed
SELECT * FROM raw_climate WHERE date IS NOT NULL
UNION ALL BY NAME SELECT * FROM ingest_weather_feed
