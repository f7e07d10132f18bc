-- uses: recorded_attempts
WITH feed_payloads AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY feed, country_code, city, indicator_code) AS payload_id, 0 AS fetched_at
    FROM (
        SELECT DISTINCT ON (feed, country_code, city, indicator_code) *, NULL AS indicator_name
        FROM recorded_attempts
        WHERE attempt = 2 OR status < 400 AND json_valid(body)
        ORDER BY attempt
    )
), undated AS (
    SELECT payload_id FROM (${decode_indicator_payloads}) WHERE year IS NULL
    UNION ALL SELECT payload_id FROM (${decode_weather_payloads}) WHERE date IS NULL
    UNION ALL SELECT payload_id FROM (${decode_displacement_payloads}) WHERE year IS NULL
), added AS (
    SELECT 'indicator' AS feed, country_code, indicator_code AS subject FROM (${ingest_indicator_feed})
    UNION ALL SELECT 'weather', country_code, city FROM (${ingest_weather_feed})
    UNION ALL SELECT 'displacement', country_code, '' FROM (${ingest_displacement_feed})
)
SELECT feed, country_code, city, indicator_code, attempt AS attempts, status, outcome, row_count,
       ifnull(n_undated, 0) AS quarantined_rows, ifnull(n_added, 0) AS appended_rows,
       row_count - quarantined_rows - appended_rows AS skipped_rows
FROM (SELECT *, coalesce(indicator_code, city, '') AS subject FROM feed_payloads)
JOIN (SELECT payload_id, outcome, row_count FROM (${feed_load_audit})) USING (payload_id)
LEFT JOIN (SELECT payload_id, count(*) AS n_undated FROM undated GROUP BY ALL) USING (payload_id)
LEFT JOIN (SELECT *, count(*) AS n_added FROM added GROUP BY ALL) USING (feed, country_code, subject)
