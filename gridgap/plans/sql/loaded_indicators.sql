-- uses: ingest_indicator_feed
-- The raw table after a load. New rows are newer than all others; their ids are left open.
SELECT * FROM raw_indicators
UNION ALL BY NAME SELECT *, 'infinity'::TIMESTAMP AS ingested_at FROM ingest_indicator_feed
