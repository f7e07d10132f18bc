-- uses: ingest_displacement_feed
SELECT * FROM raw_displacement WHERE year IS NOT NULL
UNION ALL BY NAME SELECT * FROM ingest_displacement_feed
